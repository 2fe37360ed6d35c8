import datetime as dt
import os

import pytest
from odd_texts import odd_rows

@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents with columns whose names operators might use themselves."""
    rows = [(*r, r[0], "x", dt.date(2025, 1, 1), *"abcdefghij") for r in odd_rows()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _row long, length string, part date, " + ", ".join(
        f"{name} string" for name in ("epoch", "block", "position", "_at", "_of", "_live", "place", "row", "spans", "size"))
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
