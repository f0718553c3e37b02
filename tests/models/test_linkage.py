"""Tests for record linkage against ground truth hidden from the model. All people are synthetic."""

import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casetide.models.linkage import link_events_to_extracts
from casetide.operators.events import parse_events
from casetide.schemas import FILE_ORDER
from tests.builders import (
    format_report_date,
    day,
    make_input_df,
    make_message_df,
    municipality,
    payload,
    raw_case,
    make_raw_df,
)
from tests.resources import peak_scratch_bytes

TOWNS = "CAPITAL DORITAL BELMONTE CAUCASIA ESPINAL FUNDACION GUADUAS HISPANIA JERICO".split()
REGISTER = [
    municipality(f"0{n}001", town, "NORTE" if n < 5 else "SUR")
    for n, town in enumerate(TOWNS)
]
BLOCKING_KEY_CORRUPTIONS = {
    "wrong department": lambda fields: {"departamento_nom": "ORIENTE"},
    "no department": lambda fields: {"departamento_nom": None},
    "misspelt town": lambda fields: {
        "ciudad_municipio_nom": fields["ciudad_municipio_nom"] + "n"
    },
    "wrong town": lambda fields: {"ciudad_municipio_nom": "OTRO LUGAR"},
    "no town": lambda fields: {"ciudad_municipio_nom": None},
    "wrong date": lambda fields: {
        "fecha_de_notificaci_n": format_report_date(day(365))
    },
    "no date": lambda fields: {"fecha_de_notificaci_n": None},
}


def make_random_person(rng):
    notification_day = rng.randrange(3)
    _, town, _, department, *_ = rng.choice(REGISTER[:1] * 3 + REGISTER)
    return {
        "departamento_nom": department,
        "ciudad_municipio_nom": town,
        "edad": rng.randrange(90),
        "sexo": rng.choice("FM"),
        "fuente_tipo_contagio": rng.choice(["Importado", "Relacionado", None]),
        "fecha_inicio_sintomas": format_report_date(
            day(notification_day - rng.randrange(10))
        ),
        "fecha_de_notificaci_n": format_report_date(day(notification_day)),
        "fecha_diagnostico": format_report_date(
            day(notification_day + rng.randrange(8))
        ),
        "fecha_reporte_web": format_report_date(
            day(notification_day + 8 + rng.randrange(8))
        ),
    }


def temporary_id(number):
    return str(uuid.UUID(int=number))


def run_linkage(spark, event_rows, extract_rows):
    payloads = [payload(id_de_caso=case_id, **fields) for case_id, fields in event_rows]
    raw_cases = [
        raw_case(id_de_caso=case_id, **fields) for case_id, fields in extract_rows
    ]
    return link_events_to_extracts(
        parse_events(make_message_df(spark, [*payloads, *payloads[:50], None, b"{"])),
        make_raw_df(spark, raw_cases).withColumns(dict.fromkeys(FILE_ORDER, F.lit(1))),
        make_input_df(spark, "municipalities", REGISTER),
    ).collect()


def get_corruption_type(number):
    return [*BLOCKING_KEY_CORRUPTIONS, *[None] * 13][number % 20]


def is_right(link):
    return link.temporary_id == temporary_id(int(link.id_de_caso))


@pytest.fixture(scope="module")
def links(spark):
    """Link sources that share people 400 to 999; each blocking key corruption affects 30 of them."""
    rng = random.Random(12)
    people = [make_random_person(rng) for _ in range(1500)]

    def make_noisy_copy(number):
        fields = people[number]
        if corruption := get_corruption_type(number):
            return fields | BLOCKING_KEY_CORRUPTIONS[corruption](fields)
        noisy_field = rng.choice(
            [None] * 12 + ["edad", "fecha_inicio_sintomas", "fecha_diagnostico"]
        )
        overrides = (
            {noisy_field: make_random_person(rng)[noisy_field]} if noisy_field else {}
        )
        spelling_variant = f" {fields['departamento_nom'].lower().replace('o', 'ó')}"
        return (
            fields
            | overrides
            | rng.choice([{}, {"departamento_nom": spelling_variant}])
        )

    duplicate = make_random_person(rng) | {"edad": 101}
    frequent_duplicate = make_random_person(rng) | {"edad": 102}
    event_rows = [(temporary_id(n), people[n]) for n in range(1000)]
    event_rows += [
        (temporary_id(9001), duplicate),
        (temporary_id(9002), duplicate),
        (None, duplicate),
    ]
    event_rows += [(temporary_id(8000 + n), frequent_duplicate) for n in range(30)]
    extract_rows = [(str(n), make_noisy_copy(n)) for n in range(400, 1500)]
    extract_rows += [
        ("twin", duplicate),
        (None, people[0]),
        *((f"crowd {n}", frequent_duplicate) for n in range(30)),
    ]
    return run_linkage(spark, event_rows, extract_rows)


def test_linkage_has_high_recall_and_precision(links):
    assert all(link.id_de_caso.isdigit() for link in links)
    true_positives = list(filter(is_right, links))
    assert len(true_positives) >= 0.9 * 600 and len(true_positives) >= 0.95 * len(links)
    assert set(Counter(case_id for link in links for case_id in link[:2]).values()) == {
        1
    }
    assert all(0.5 <= link.match_probability <= 1 for link in links)
    assert {"", "fecha_diagnostico", "municipio"} <= {
        link.differing_fields for link in true_positives
    }


@pytest.mark.parametrize("fault", BLOCKING_KEY_CORRUPTIONS)
def test_linkage_tolerates_corrupted_location_or_notification_date(links, fault):
    affected = [
        link for link in links if get_corruption_type(int(link.id_de_caso)) == fault
    ]
    true_positives = list(filter(is_right, affected))
    assert len(true_positives) >= 0.9 * 30 and len(true_positives) >= 0.9 * len(
        affected
    )


def test_nulls_on_both_sides_do_not_count_as_agreement(spark):
    rng = random.Random(13)
    people = [make_random_person(rng) for _ in range(300)]
    people[0] = dict.fromkeys(people[0]) | {"sexo": "F"}
    people[1] |= {"fecha_inicio_sintomas": None, "fuente_tipo_contagio": "Importado"}
    event_rows = [(temporary_id(n), fields) for n, fields in enumerate(people)]
    extract_rows = [(str(n), fields) for n, fields in enumerate(people)]
    links_by_id = {
        link.id_de_caso: link for link in run_linkage(spark, event_rows, extract_rows)
    }
    assert "0" not in links_by_id
    assert links_by_id["1"].missing_fields == "fecha_inicio_sintomas"
    assert links_by_id["1"].match_weight < max(
        link.match_weight for link in links_by_id.values()
    )


def rare_person(number):
    """Build a person with a unique age and unique dates."""
    date_fields = [
        name
        for name in make_random_person(random.Random(0))
        if name.startswith("fecha")
    ]
    unique_dates = {
        name: format_report_date(day(100 + 10 * number + n))
        for n, name in enumerate(date_fields)
    }
    overrides = {"edad": 100 + number, "sexo": "F", "fuente_tipo_contagio": "Importado"}
    return make_random_person(random.Random(number)) | unique_dates | overrides


def test_links_likely_matches_with_multiple_missing_or_mismatched_fields(spark):
    rng = random.Random(15)
    people = [
        *map(rare_person, range(4)),
        *(make_random_person(rng) for _ in range(400)),
    ]
    # When data entry errors are common, a unique town is enough to link despite three mismatches.
    events = [
        fields | {"ciudad_municipio_nom": f"VEREDA {n}"}
        for n, fields in enumerate(people)
    ]
    entries = [dict(fields) for fields in events]
    for fields in entries[4:]:
        noisy_field = rng.choice(["sexo", "edad", "fuente_tipo_contagio"])
        fields[noisy_field] = make_random_person(rng)[noisy_field]
    entries[0] |= dict.fromkeys(["sexo", "fuente_tipo_contagio", "fecha_diagnostico"])
    events[1] |= dict.fromkeys(["sexo", "fecha_inicio_sintomas"])
    entries[1] |= dict.fromkeys(
        ["fuente_tipo_contagio", "fecha_diagnostico", "fecha_reporte_web"]
    )
    events[2] |= dict.fromkeys(
        ["fuente_tipo_contagio", "fecha_diagnostico", "fecha_reporte_web"]
    )
    entries[2] |= {"sexo": "M"}
    entries[3] |= {"sexo": "M", "edad": 30, "fuente_tipo_contagio": "Relacionado"}
    event_rows = [(temporary_id(n), fields) for n, fields in enumerate(events)]
    extract_rows = [(str(n), fields) for n, fields in enumerate(entries)]
    true_positives = filter(is_right, run_linkage(spark, event_rows, extract_rows))
    actual = {
        link.id_de_caso: (link.differing_fields, link.missing_fields)
        for link in true_positives
    }
    assert [actual.get(case_id) for case_id in "0123"] == [
        ("", "fecha_diagnostico,sexo,tipo_contagio"),
        (
            "",
            "fecha_inicio_sintomas,fecha_diagnostico,fecha_reporte,sexo,tipo_contagio",
        ),
        ("sexo", "fecha_diagnostico,fecha_reporte,tipo_contagio"),
        ("edad_anios,sexo,tipo_contagio", ""),
    ]


@pytest.fixture(scope="module")
def contested(spark):
    """Map event numbers to linked case IDs. People 0 to 4 share blocks with other candidates."""
    rng = random.Random(16)
    people = [
        *map(rare_person, range(5)),
        *(make_random_person(rng) for _ in range(400)),
    ]
    events, entries = dict(enumerate(people)), dict(enumerate(people))

    def with_onset(number, onset):
        return people[number] | {
            "fecha_inicio_sintomas": onset and format_report_date(day(onset))
        }

    events |= {0: with_onset(0, None), 1000: with_onset(0, 50)}
    entries |= {
        1: with_onset(1, None),
        **{1100 + n: with_onset(1, 50) for n in range(30)},
    }
    events |= {2: with_onset(2, None), 1200: with_onset(2, None)}
    entries |= {1300: people[3], 1301: with_onset(3, None)}
    events |= {1400: with_onset(4, None)}
    event_rows = [(temporary_id(n), fields) for n, fields in events.items()]
    extract_rows = [(str(n), fields) for n, fields in entries.items()]
    linked_ids = {
        link.temporary_id: link.id_de_caso
        for link in run_linkage(spark, event_rows, extract_rows)
    }
    return {
        n: linked_ids[temporary_id(n)] for n in events if temporary_id(n) in linked_ids
    }


def test_links_unique_best_pair_in_multi_candidate_block(contested):
    assert [contested.get(number) for number in (0, 1, 4)] == ["0", "1", "4"]
    assert not contested.keys() & {1000, 1400}


def test_ties_stay_unlinked_without_fallback_to_weaker_candidate(contested):
    assert not contested.keys() & {2, 1200, 3}


def test_scratch_space_stays_bounded_with_many_null_patterns(spark):
    rng = random.Random(17)
    people = [make_random_person(rng) for _ in range(3000)]

    def with_random_nulls(fields):
        return fields | dict.fromkeys(
            rng.sample(list(fields), rng.choice([0, 0, 1, 2, 3]))
        )

    event_rows = [
        (temporary_id(n), with_random_nulls(fields)) for n, fields in enumerate(people)
    ]
    extract_rows = [
        (str(n), with_random_nulls(fields)) for n, fields in enumerate(people)
    ]
    peak_bytes = peak_scratch_bytes(
        spark, lambda: run_linkage(spark, event_rows, extract_rows)
    )
    assert 0 < peak_bytes / (len(event_rows) + len(extract_rows)) < 1500
