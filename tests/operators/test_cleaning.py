"""Tests for the normalization and validation rules applied during cleaning."""

from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetide import DEFAULT_RULES, LENIENT_RULES, clean_cases
from casetide.operators.cleaning import cleaning_audit, rejected_cases
from casetide.schemas import RAW_NAMES
from tests.builders import make_clean_case, make_clean_df, raw_case, make_raw_df
from tests.odd_rows import DATE_TEXTS
from tests.support import values

LABELS = {
    "sexo": {
        "f": "F",
        "Femenino": "F",
        "masculino": "M",
        " F": "Desconocido",
        None: "Desconocido",
    },
    "estado": {"LEVE": "Leve", "grave": "Grave", "Leve ": "N/A", "Asintomático": "N/A"},
    "recuperado": {
        "activo": "Activo",
        "fallecido": "Fallecido",
        "N/A": "N/A",
        None: "N/A",
    },
    "tipo_contagio": {"en estudio": "En Estudio", "Comunitaria": "Desconocido"},
    "ubicacion": {
        "Hospital UCI": "UCI",
        "hospital": "Hospital",
        "UCI": "N/A",
        "": "N/A",
    },
}


def cleaned(spark, rows, rules=DEFAULT_RULES):
    return clean_cases(make_raw_df(spark, rows), rules)


def test_valid_row_has_expected_schema_and_values(spark):
    clean_df = cleaned(spark, [raw_case()])
    expected_df = make_clean_df(spark, [make_clean_case()])
    assert clean_df.dtypes == expected_df.dtypes
    assert clean_df.collect() == expected_df.collect()


@pytest.mark.parametrize("column", LABELS)
def test_label_matching_is_case_insensitive_and_does_not_trim(spark, column):
    rows = [
        raw_case(**{RAW_NAMES.get(column, column): label}) for label in LABELS[column]
    ]
    assert values(cleaned(spark, rows), column) == list(LABELS[column].values())


def test_converts_age_to_years_and_defaults_unknown_units_to_years(spark):
    ages = {
        (40, 1): 40.0,
        (6, 2): 0.5,
        (73, 3): 0.2,
        (40, 9): 40.0,
        (40, None): 40.0,
        (-1, 1): -1,
    }
    rows = [raw_case(edad=age, unidad_medida=unit) for age, unit in ages]
    assert values(cleaned(spark, rows), "edad_anios") == list(ages.values())


def test_rows_with_invalid_required_fields_are_rejected_unchanged_with_reasons(spark):
    invalid_rows = [
        (raw_case(fecha_reporte_web=None), ["no_report_date"]),
        (raw_case(fecha_reporte_web="2021-02-30T00:00:00.000"), ["bad_report_date"]),
        (raw_case(departamento_nom=None), ["no_department"]),
        (raw_case(ciudad_municipio_nom=None, edad=None), ["no_municipality", "no_age"]),
    ]
    raw_df = make_raw_df(spark, [row for row, _ in invalid_rows])
    assert clean_cases(raw_df).isEmpty()
    assert [row.asDict() for row in rejected_cases(raw_df).collect()] == [
        row | {"reasons": reasons} for row, reasons in invalid_rows
    ]


def test_keeps_rows_with_optional_nulls_blank_names_or_duplicates(spark):
    rows = [
        raw_case(sexo=None, id_de_caso=None, departamento=None, ciudad_municipio=None),
        raw_case(departamento_nom="", ciudad_municipio_nom=" ", fecha_muerte="ayer"),
        raw_case(),
        raw_case(),
    ]
    assert values(cleaned(spark, rows), "fecha_muerte") == [None] * 4


def test_lenient_rules_accept_rows_rejected_by_default(spark):
    row = raw_case(
        fecha_reporte_web="5/3/2021",
        fuente_tipo_contagio=" comunitaria",
        ubicacion="uci ",
    )
    assert cleaned(spark, [row]).isEmpty()
    assert cleaned(spark, [row], LENIENT_RULES).first().asDict() == make_clean_case(
        fecha_reporte=date(2021, 3, 5), tipo_contagio="Comunitaria", ubicacion="UCI"
    )


def test_custom_rules_do_not_mutate_defaults(spark):
    rules = replace(DEFAULT_RULES, required=("id_de_caso",), units_per_year={4: 52})
    rules = rules.with_spellings("estado", {"asintomático": "Leve"})
    row = raw_case(
        estado="Asintomático", departamento_nom=None, edad=26, unidad_medida=4
    )
    valid_df = cleaned(spark, [row, raw_case(id_de_caso=None)], rules)
    assert valid_df.select("estado", "edad_anios").collect() == [("Leve", 0.5)]
    assert values(cleaned(spark, [raw_case(estado="Asintomático")]), "estado") == [
        "N/A"
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            raw_case,
            fecha_reporte_web=st.sampled_from([None, *DATE_TEXTS]),
            departamento_nom=st.sampled_from([None, "", "SUR"]),
            edad=st.none() | st.integers(-1, 999),
        ),
        max_size=40,
    )
)
def test_audit_row_counts_reconcile(spark, rows):
    raw_df = make_raw_df(spark, rows)
    audit = cleaning_audit(rejected_cases(raw_df), len(rows)).first()
    assert audit.rows_kept == clean_cases(raw_df).count()
    assert audit.rows_dropped + audit.rows_kept == audit.rows_in == len(rows)
    assert audit.no_age == sum(row["edad"] is None for row in rows)
