"""People with several customer ids, on hand-built records and against a plain search."""

from __future__ import annotations

import datetime
import re

import pytest

from creditlake.plans.identities import merge_identities, merged_customers, plain_name
from creditlake.plans.history import dated
from deliveries import deliveries


def test_names_without_case_white_space_and_accents():
    assert len({plain_name(name) for name in ("José  Muñoz", "josé MUÑOZ", "JOSE\tMUNOZ ", "Josemunoz")}) == 1
    assert plain_name("Straße") == plain_name("STRASSE")
    assert plain_name("Ana") != plain_name("Anna") and plain_name("O'Neil") != plain_name("ONeil")


def test_belonging_carries_over(spark):
    chain = [{"Customer_ID": f"C{i:02}", "SSN": f"111-11-{k:04}", "Name": "Eva"} for i in range(40) for k in (i, i + 1)]
    others = [
        {"Customer_ID": "X1", "SSN": "222-22-2222"}, {"Customer_ID": "X0", "SSN": "222-22-2222", "Name": "ÁNA", "loaded_on": "2025-04-05", "Month": "March"},
        {"Customer_ID": "X0", "SSN": None, "Month": "Janvier"}, {"Customer_ID": "X2", "SSN": "222-22-2222", "Name": "Bea"},
        {"Customer_ID": "Y1", "SSN": "#F%$D@*&8"}, {"Customer_ID": "Y2", "SSN": "#F%$D@*&8"}, {"Customer_ID": "Z1", "SSN": "３33-33-3333"},
        {"Customer_ID": "Z2", "SSN": "３33-33-3333"}, {"Customer_ID": None, "SSN": "222-22-2222"}, {"Customer_ID": "N1", "SSN": "444-44-4444", "Name": None},
        {"Customer_ID": "N2", "SSN": "444-44-4444", "Name": None},
    ]
    found = {row.Customer_ID: tuple(row)[1:] for row in merged_customers(deliveries(spark, chain + others + others)).collect()}
    january, march = datetime.date(2024, 1, 1), datetime.date(2025, 3, 1)
    assert found == {f"C{i:02}": ("C00", 40, january, january) for i in range(40)} | {
        "X0": ("X0", 2, march, march), "X1": ("X0", 2, january, january)
    }
    assert merged_customers(deliveries(spark, others).limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_people_against_a_plain_search(spark, data_root, name):
    folder = f"{data_root}/{name}"
    records = dated(spark.read.parquet(f"{folder}/credit_deliveries.parquet")).filter("Customer_ID is not null").collect()
    person = {record.Customer_ID: record.Customer_ID for record in records}
    groups = {}
    for record in records:
        if record.Name and re.fullmatch("[0-9]{3}-[0-9]{2}-[0-9]{4}", record.SSN or ""):
            groups.setdefault((record.SSN, plain_name(record.Name)), set()).add(record.Customer_ID)
    for _ in person:
        before = dict(person)
        for members in groups.values():
            least = min(person[member] for member in members)
            person.update(dict.fromkeys(members, least))
        if person == before:
            break
    sizes = {one: sum(other == one for other in person.values()) for one in set(person.values())}
    expected = {customer: (one, sizes[one]) for customer, one in person.items() if sizes[one] > 1}
    assert expected
    assert {row.Customer_ID: (row.person_id, row.ids) for row in merge_identities(spark, folder).collect()} == expected
