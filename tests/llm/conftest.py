import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_package():
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join(x for x in (root, os.environ.get("PYTHONPATH")) if x)


@pytest.fixture(scope="session")
def docs(spark, data_dir, workers_find_the_package):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


@pytest.fixture(scope="session")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_docs(spark, workers_find_the_package):
    """Made-up texts: null, empty, blank, one word, one very long word, odd characters, repeated rows, and extra columns."""
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "x" * 50_000), (6, "Zeile eins.\nZeile zwei!\n\nabc 123 don't <|endoftext|> ▁"),
        (7, "naïve 漢字 \u0000 \u2028 🙂\u200d\ufeff"), (8, "same text here twice"), (9, "same text here twice"), (9, "same text here twice"), (None, "no id here"), (10, "a b c " * 30_000),
    ]
    return spark.createDataFrame([(i, t, "x", 1.0, 2) for i, t in rows], "doc_id long, text string, line string, score double, size int")
