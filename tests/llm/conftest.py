import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, repeated and very long texts, a null and a repeated id, and a column whose name the operators use inside."""
    long = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))
    rows = [
        (1, "Alpha beta gamma delta epsilon zeta eta theta", "en"),
        (2, "alpha BETA gamma delta epsilon zeta eta theta", "en"),
        (3, None, None),
        (4, "", "en"),
        (5, " \n\t ", "de"),
        (6, long, "de"),
        (6, long, "de"),
        (None, "Ünï cödé 中文 ½ text", None),
        (8, "one two", "en"),
    ]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, row string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
