"""Small texts that tests build, with odd rows among them."""
import random

SCHEMA = "doc_id long, text string, code string, fingerprint long, found string, label double"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(("ra", "to", "mi", "ken", "so", "ul", "é")) for _ in range(draw.randint(1, 4)))
                    for _ in range(words))


def odd_documents(spark, texts):
    """``texts`` after null, empty, blank, long and repeated rows, with other columns
    whose names the operators use themselves."""
    rows = [(None, prose(90, 30)), (1, None), (2, ""), (3, " \n\t"), (4, prose(91, 20_000)), (5, "a b"), (5, "a b")]
    rows += [(10 + i, text) for i, text in enumerate(texts)]
    return spark.createDataFrame([(*row, "x", 1, None, 0.5) for row in rows], SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
