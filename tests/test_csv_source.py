"""CSV files give the values that were written, whatever the order and names of columns and files."""

from __future__ import annotations

import csv
import os

import pytest

from deliverlens import job
from deliverlens.sources.tables import CSV_NULL_TOKENS, SCHEMAS, TABLE_NAMES, profile_columns, read_tables

# Made up for the test: text that a careless reader would change.
TRICKY = ['say "hi"', "a\r\nb\nc", " NA ", "back\\slash\\", ",", "na", "N/a", "é é", "'", "\ttab", '"']


def _write(folder, name, rows, columns, file_name=None):
    with open(f"{folder}/{file_name or name + '.csv'}", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(columns)
        writer.writerows([[row.get(column, "") for column in columns] for row in rows])


@pytest.fixture()
def folder(tmp_path):
    for name in TABLE_NAMES:
        _write(tmp_path, name, [], [field.name for field in SCHEMAS[name].fields])
    return str(tmp_path)


def test_text_stays_and_only_exact_tokens_are_missing(spark, folder):
    texts = TRICKY + list(CSV_NULL_TOKENS)
    rows = [{"review_id": f"r{i}", "order_id": "o", "review_score": "1" if i % 2 else "NaN", "review_comment_title": text,
             "review_comment_message": "x", "review_creation_date": "2022-01-01 00:00:00.123456"} for i, text in enumerate(texts)]
    columns = [field.name for field in SCHEMAS["order_reviews"].fields][::-1]
    _write(folder, "order_reviews", rows, columns, "opinions.txt")
    os.rename(f"{folder}/order_reviews.csv", f"{folder}/unused")
    tables = read_tables(spark, folder, "csv", files={"order_reviews": "opinions.txt"})
    got = {int(r.review_id[1:]): r for r in tables.order_reviews.collect()}
    assert [got[i].review_comment_title for i in range(len(texts))] == TRICKY + [None] * len(CSV_NULL_TOKENS)
    assert [got[i].review_score for i in range(4)] == [None, 1, None, 1]
    assert got[0].review_creation_date.microsecond == 123456
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile_columns(tables).collect()}
    assert profile["order_reviews", "review_comment_title"] == (
        len(texts), len(CSV_NULL_TOKENS), len(TRICKY), sum(map(len, TRICKY)))
    assert profile["order_reviews", "review_score"] == (len(texts), len(texts) - len(texts) // 2, 1, None)
    assert profile["customers", "customer_city"] == (0, 0, 0, 0)
    assert len(profile) == sum(len(schema.fields) for schema in SCHEMAS.values())


def test_a_missing_file_stops_the_job_before_it_writes(spark, folder, tmp_path):
    os.rename(f"{folder}/sellers.csv", f"{folder}/elsewhere")
    with pytest.raises(FileNotFoundError, match="sellers.csv"):
        job.run_job_from_csv(spark, folder, f"{tmp_path}/output")
    assert not os.path.exists(f"{tmp_path}/output")
