SELECT
    * EXCLUDE (departamento, ciudad_municipio, pais_viajo_1_cod, pais_viajo_1_nom)
    RENAME (per_etn_ AS cod_etnia, nom_grupo_ AS grupo_etnico)
FROM raw_cases
