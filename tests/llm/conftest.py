import pytest


@pytest.fixture(scope="session")
def odd_rows():
    """Documents made up for the tests: NULLs, empty and long texts, copies and
    repeated rows."""
    prose = " ".join(f"word{i % 97} filler{i}" for i in range(400))
    return [
        (1, "The quick brown fox jumps over the lazy dog near the old river bank today", "en", "a"),
        (2, "The  quick brown fox\njumps over the lazy dog near the old river bank today", "en", "a"),
        (2, "The  quick brown fox\njumps over the lazy dog near the old river bank today", "en", "a"),
        (3, None, None, None),
        (4, "", "en", "b"),
        (5, " \t\r\n", "de", None),
        (6, "Licensed under CC BY-NC 4.0. All rights reserved. cc\u00a0by all rights, reserved", "en", "b"),
        (7, prose, "en", "c"),
        (8, prose.replace("filler17 ", "other "), "en", "c"),
        (9, "x" * 30_000, "fr", "c"),
        (10, "Ünïcode 😀 tëxt  with   gaps \u2003 and 12345 numbers!? it's <|endoftext|> here", "fr", "\U0001f600"),
        (None, "no id but words", "en", "\uffff"),
        (11, "one", "de", "a"),
        (12, "ONE", "de", "a"),
        (13, "1234 !!", "de", "a"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """The odd rows with further columns named like the operators' own."""
    rows = [(*row, i, "x") for i, row in enumerate(odd_rows)]
    schema = "doc_id long, text string, lang string, source string, size int, _digest string"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")


@pytest.fixture(scope="session")
def corpus(spark, root):
    return spark.read.parquet(f"{root}/sf0.001/documents.parquet")
