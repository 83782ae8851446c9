import os
import random
import tempfile

import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("lagcast-tests")
               .config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents with copies, near copies, shared passages, notices and odd rows."""
    rng = random.Random(7)
    vocabulary = ["tal", "ré", "von", "Mira", "kel", "sud,", "PAN", "oso.", "lune", "été", "bor", "x1", "7", "grau\n", "\t"]

    def prose(n):
        return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "a", "en", "is"]) for _ in range(n))

    base = [prose(rng.choice([3, 30, 90, 260])) for _ in range(60)]
    passage = prose(110)
    texts = list(base)
    texts += [base[1]] * 5 + [base[2]] * 2
    for k in range(12):  # near copies: one word changed
        words = base[5 + k % 3].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [prose(20) + " " + passage + " " + prose(15) for _ in range(6)]
    texts += [None, "", " ", "\n\n", "a", "é", "one two", "One  two", "one two three", "!!! ???", "😀 ßa　b", "z" * 5000,
              "ab " * 3000, "Licensed under CC BY-NC 4.0.\nAll rights reserved. all, rights; RESERVED",
              "GNU General Public License, cc by cc by"]
    rows = [(i * 3, t, None if i % 11 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="session")
def texts(corpus) -> dict:
    return {r.doc_id: r.text for r in corpus.collect()}


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and repeated ids, repeated rows and a column named like a result."""
    return spark.createDataFrame(
        [(None, "alpha beta gamma delta epsilon", "en", "a", 1, "x"), (None, None, None, None, None, None),
         (5, "alpha beta gamma delta epsilon", "en", "a", 1, "x"), (5, "alpha beta gamma delta epsilon", "en", "a", 1, "x"),
         (6, "", "de", None, 0, "y")], SCHEMA + ", score string")
