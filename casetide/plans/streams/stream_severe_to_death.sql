WITH events AS MATERIALIZED (FROM {{described_events}})
SELECT
    death.id_de_caso,
    death.topic_partition AS death_partition,
    death.topic_offset AS death_offset,
    death.arrived_at AS death_arrival,
    warning.topic_partition AS warning_partition,
    warning.topic_offset AS warning_offset,
    warning.arrived_at AS warning_arrival
FROM (FROM events WHERE severity = 'Fallecido') death
LEFT JOIN (FROM events WHERE severity = 'Grave') warning
    ON warning.id_de_caso = death.id_de_caso
    AND death.arrived_at BETWEEN warning.arrived_at AND warning.arrived_at + INTERVAL 48 HOUR
