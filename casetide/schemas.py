"""Schemas for raw cases, cleaned cases and JSON case events.

Column names are in Spanish to match the published dataset.
"""

from collections.abc import Sequence

# Columns of the published case list, in file order.
RAW_COLUMNS = (
    "fecha_reporte_web",
    "id_de_caso",
    "fecha_de_notificaci_n",
    "departamento",
    "departamento_nom",
    "ciudad_municipio",
    "ciudad_municipio_nom",
    "edad",
    "unidad_medida",
    "sexo",
    "fuente_tipo_contagio",
    "ubicacion",
    "estado",
    "pais_viajo_1_cod",
    "pais_viajo_1_nom",
    "recuperado",
    "fecha_inicio_sintomas",
    "fecha_muerte",
    "fecha_diagnostico",
    "fecha_recuperado",
    "tipo_recuperacion",
    "per_etn_",
    "nom_grupo_",
)

# JSON keys of a case event, in serialization order.
EVENT_FIELDS = (
    "fecha_reporte_web",
    "id_de_caso",
    "fecha_de_notificaci_n",
    "departamento_nom",
    "ciudad_municipio_nom",
    "edad",
    "unidad_medida",
    "sexo",
    "fuente_tipo_contagio",
    "ubicacion",
    "estado",
    "recuperado",
    "fecha_inicio_sintomas",
    "fecha_diagnostico",
    "fecha_muerte",
    "fecha_recuperado",
    "tipo_recuperacion",
    "cod_etnia",
    "grupo_etnico",
)

# Age, age unit and ethnicity code are integers. All other source fields are strings.
INTEGER_FIELDS = frozenset({"edad", "unidad_medida", "per_etn_", "cod_etnia"})

# Raw-to-clean column name mapping. The department name becomes `departamento`, so the department
# code is renamed to avoid a collision.
CLEAN_NAMES = {
    "fecha_reporte_web": "fecha_reporte",
    "fecha_de_notificaci_n": "fecha_notificacion",
    "departamento": "cod_departamento",
    "departamento_nom": "departamento",
    "ciudad_municipio_nom": "municipio",
    "fuente_tipo_contagio": "tipo_contagio",
    "per_etn_": "cod_etnia",
    "nom_grupo_": "grupo_etnico",
}
RAW_NAMES = {clean: raw for raw, clean in CLEAN_NAMES.items()}

AGE_INPUTS = ("edad", "unidad_medida")
CLEAN_COLUMNS = (
    *(CLEAN_NAMES.get(name, name) for name in RAW_COLUMNS if name not in AGE_INPUTS),
    "edad_anios",
)
DATE_COLUMNS = tuple(name for name in CLEAN_COLUMNS if name.startswith("fecha_"))
EVENT_DATE_FIELDS = tuple(name for name in EVENT_FIELDS if name.startswith("fecha_"))

# Events do not include place codes or the country of origin.
_LIST_ONLY_COLUMNS = (
    "cod_departamento",
    "ciudad_municipio",
    "pais_viajo_1_cod",
    "pais_viajo_1_nom",
)
CLEAN_EVENT_COLUMNS = tuple(
    name for name in CLEAN_COLUMNS if name not in _LIST_ONLY_COLUMNS
)

CASE_ID = "id_de_caso"
PLACE_FIELDS = ("departamento_nom", "ciudad_municipio_nom")

# Partition and offset uniquely identify a message. The sort keys below define a total order for
# messages and for extract lines.
PARTITION_OFFSET_COLUMNS = ("topic_partition", "topic_offset")
ARRIVAL_ORDER = ("arrived_at", *PARTITION_OFFSET_COLUMNS)
FILE_ORDER = ("exported_at", "file_id", "line_no")

_SOURCE_TYPES = dict.fromkeys(INTEGER_FIELDS, "int")
_CLEAN_TYPES = {
    **_SOURCE_TYPES,
    **dict.fromkeys(DATE_COLUMNS, "date"),
    "edad_anios": "double",
}


def source_schema(names: Sequence[str]) -> str:
    """Build a DDL schema string for the given raw columns or event fields."""
    return ", ".join(f"{name} {_SOURCE_TYPES.get(name, 'string')}" for name in names)


def clean_schema(names: Sequence[str]) -> str:
    """Build a DDL schema string for the given columns after cleaning."""
    return ", ".join(f"{name} {_CLEAN_TYPES.get(name, 'string')}" for name in names)


RAW_SCHEMA = source_schema(RAW_COLUMNS)
EVENT_SCHEMA = source_schema(EVENT_FIELDS)
PARTITION_OFFSET_SCHEMA = "topic_partition bigint, topic_offset bigint"
MESSAGE_SCHEMA = f"{PARTITION_OFFSET_SCHEMA}, arrived_at timestamp_ntz, payload binary"
