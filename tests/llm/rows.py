"""Small odd document tables.  All texts are made up for the tests."""

import random

PROSE = "the quick onion stirs a calm river while seven lamps argue about winter bread and old maps".split()


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(PROSE) + str(rng.randrange(40)) for _ in range(n))


def documents(spark, texts, first_id=1):
    """A documents table with a repeated row, a null id and a column whose name an operator might use itself."""
    rows = [(first_id + i, t, "x") for i, t in enumerate(texts)]
    rows += [rows[-1], (None, "a row without an id and with a few words in it", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string")


ODD_TEXTS = [None, "", " \n\t ", "word", "Ünï çødé 漢字 🙂", "a " * 3000, "x" * 5000, prose(60, 1), prose(60, 1)]
