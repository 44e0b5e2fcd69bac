"""Small document tables for the tests of the corpus operators. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(words: int, seed: int) -> str:
    """Prose of invented words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vor ple ost und ei ñu".split()
    made = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)]
    return " ".join(word + rng.choice(["", "", "", "", ",", ".\n"]) for word in made).strip()


def documents(spark, texts, ids=None):
    """A documents table of the given texts; ids count from 0 unless given."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in zip(ids, texts, strict=True)],
                                 SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, repeated rows and ids, a word of 70,000 letters, and columns
    whose names the operators also use."""
    long = invented(3000, 7)
    rows = [(5, long), (5, long), (5, "another text under the same id"), (None, "no id " + invented(40, 3)), (None, None),
            (8, None), (9, ""), (10, "  \n\t "), (11, "x" * 70_000), (12, "!!! ??? ..."), (13, "<|endoftext|> <s> end́ ΑΣ ΣΑΣ"),
            (14, "one"), (14, "one"), (15, "İstanbul  two  spaces \n and \x1c controls 　 here"), (16, "a b"), (17, "a b")]
    return spark.createDataFrame([(i, text, None, None, None, i, "key") for i, text in rows],
                                 SCHEMA + ", score long, `key` string")
