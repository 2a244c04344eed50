"""Made-up document rows for the text operators, odd ones included."""

import random

DOCUMENTS = "doc_id long, text string, lang string"


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n_words))


def documents(spark, texts, first_id=0):
    return spark.createDataFrame([(first_id + i, t, "en") for i, t in enumerate(texts)], DOCUMENTS)
