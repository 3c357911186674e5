import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Made-up documents with the odd cases every operator must take."""
    prose = " ".join(f"word{i}" for i in range(120))
    texts = [
        (1, prose), (2, prose.replace("word60 ", "other ")), (3, f"  {prose}\n"), (4, prose), (4, prose),
        (5, None), (6, ""), (7, " \n\t "), (None, prose), (8, "a b c"), (9, "x " * 30_000), (10, f"start here {prose} and end"),
        (11, "Zürich 漢字 🙂 é́ " * 20),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, digest int, features string"
    return spark.createDataFrame([(i, t, "en", None if i == 8 else "s", len(t or ""), "s", 1, "f") for i, t in texts], schema)
