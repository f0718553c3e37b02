SELECT * REPLACE (
    coalesce(
        MAP {'f': 'F', 'femenino': 'F', 'm': 'M', 'masculino': 'M'}[lower(sexo)],
        'Desconocido'
    ) AS sexo,
    coalesce(
        MAP {
            'leve': 'Leve', 'moderado': 'Moderado', 'grave': 'Grave', 'fallecido': 'Fallecido'
        }[lower(estado)],
        'N/A'
    ) AS estado,
    coalesce(
        MAP {
            'activo': 'Activo', 'fallecido': 'Fallecido', 'recuperado': 'Recuperado'
        }[lower(recuperado)],
        'N/A'
    ) AS recuperado,
    coalesce(
        MAP {
            'relacionado': 'Relacionado', 'importado': 'Importado', 'en estudio': 'En Estudio'
        }[lower(tipo_contagio)],
        'Desconocido'
    ) AS tipo_contagio,
    coalesce(
        MAP {
            'casa': 'Casa', 'hospital': 'Hospital', 'hospital uci': 'UCI', 'fallecido': 'Fallecido'
        }[lower(ubicacion)],
        'N/A'
    ) AS ubicacion
)
FROM {{drop_incomplete}}
