WITH cases AS MATERIALIZED (SELECT *, row_number() OVER () AS entry FROM {{clean_cases}})
SELECT
    related.id_de_caso,
    related.departamento,
    related.municipio,
    related.fecha_reporte,
    count(imported.entry) AS candidates,
    max(imported.fecha_reporte) AS import_date,
    first(imported.id_de_caso ORDER BY imported.fecha_reporte DESC, imported.id_de_caso)
        AS import_id
FROM (FROM cases WHERE tipo_contagio = 'Relacionado') related
LEFT JOIN (FROM cases WHERE tipo_contagio = 'Importado') imported
    ON imported.departamento = related.departamento AND imported.municipio = related.municipio
    AND imported.fecha_reporte BETWEEN related.fecha_reporte - 14 AND related.fecha_reporte - 1
GROUP BY related.entry, 1, 2, 3, 4
