SELECT * RENAME (
    fecha_reporte_web AS fecha_reporte,
    fecha_de_notificaci_n AS fecha_notificacion,
    departamento AS cod_departamento,
    departamento_nom AS departamento,
    ciudad_municipio_nom AS municipio,
    fuente_tipo_contagio AS tipo_contagio,
    per_etn_ AS cod_etnia,
    nom_grupo_ AS grupo_etnico
)
FROM raw_cases
