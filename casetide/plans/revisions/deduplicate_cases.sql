SELECT *, count(*) OVER (PARTITION BY id_de_caso) AS entries
FROM {{clean_cases}}
WHERE id_de_caso IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_de_caso
    ORDER BY
        fecha_reporte DESC, fecha_notificacion DESC, cod_departamento DESC, departamento DESC,
        ciudad_municipio DESC, municipio DESC, sexo DESC, tipo_contagio DESC, ubicacion DESC,
        estado DESC, pais_viajo_1_cod DESC, pais_viajo_1_nom DESC, recuperado DESC,
        fecha_inicio_sintomas DESC, fecha_muerte DESC, fecha_diagnostico DESC,
        fecha_recuperado DESC, tipo_recuperacion DESC, cod_etnia DESC, grupo_etnico DESC,
        edad_anios DESC
) = 1
