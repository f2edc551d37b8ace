"""Counts of spans by kind. All addresses, numbers and keys here are made up for the tests."""

from terrastat.llm import pii, secret_scan


def write(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    rows = [(1, "from 10.0.0.1 and 10.0.0.2 to 10.0.0.3"), (2, "a@b.example, c@d.example, call +351 912 345 678"),
            (3, "4111 1111 1111 1111"), (4, None)]
    found = pii.personal_data(spark, write(spark, tmp_path, rows)).collect()
    counts = {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in found}
    assert counts == {1: (0, 3, 0, 0), 2: (2, 0, 0, 1), 3: (0, 0, 1, 0), 4: (0, 0, 0, 0)}


def test_secrets_are_counted_by_kind(spark, tmp_path):
    key, digits = "AKIA" + "QZ7M" * 4, "0123456789abcdef" * 2
    rows = [(1, f"{key} and {key} and {key}"), (2, f"password = hunter2hunter2 {digits}"), (3, f"{digits} {digits}"), (4, None)]
    found = secret_scan.document_secrets(spark, write(spark, tmp_path, rows)).collect()
    counts = {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"]) for r in found}
    assert counts == {1: (0, 3, 0), 2: (1, 0, 1), 3: (0, 0, 2), 4: (0, 0, 0)}
