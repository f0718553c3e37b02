SELECT
    report_month,
    estado,
    count(*) FILTER (ubicacion = 'Casa') AS casa,
    count(*) FILTER (ubicacion = 'Hospital') AS hospital,
    count(*) FILTER (ubicacion = 'UCI') AS uci,
    count(*) FILTER (ubicacion = 'Fallecido') AS fallecido,
    count(*) FILTER (ubicacion = 'N/A') AS not_stated,
    (hospital + uci) / nullif(casa + hospital + uci, 0) AS admitted_share
FROM {{described_cases}}
GROUP BY report_month, estado
