import pytest

from crema.session import configure

#: Made-up texts with what real tables hold: nulls, empty and blank texts, repeats, ties and odd characters.
ODD_TEXTS = [
    None, "", "  \n\t ", "one", "two words", "it's  we'll\n\n don't 12½ x² 漢字 é!? <|endoftext|> end  ",
    "a b " * 90, "a b " * 90, "Long lines repeat here.\n" * 12,
    " ".join(f"word{i}" for i in range(80)), "start " + " ".join(f"word{i}" for i in range(10, 60)) + " finish",
    " ".join(f"Word{i % 37}" for i in range(3000)), "x" * 5000,
]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with a repeated row, a missing id and extra columns whose names results use too."""
    rows = [(i, t, "en", None if i % 5 == 0 else f"src{i % 3}", len(t or ""), i, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[9], (None, "no id here", "en", "src0", 10, 1, "y")]
    return configure(spark).createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, score long, kept string").repartition(3)


@pytest.fixture(scope="session")
def texts(docs):
    """Id and text of every row of ``docs``, null texts as empty."""
    return [(r.doc_id, r.text or "") for r in docs.collect()]

