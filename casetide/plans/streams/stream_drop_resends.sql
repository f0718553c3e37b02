FROM {{case_events}}
QUALIFY id_de_caso IS NULL OR fecha_reporte_web IS NULL OR row_number() OVER (
    PARTITION BY id_de_caso, fecha_reporte_web ORDER BY arrived_at, topic_partition, topic_offset
) = 1
