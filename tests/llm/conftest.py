import random

import pytest

SYLLABLES = {
    "en": "the and ing tion er ed th wh ou ly st".split(),
    "de": "der sch ung keit ein ge zu ach pf tz und".split(),
    "fr": "eau elle que les ment ou tre eux oi ch la".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, digest string, file long"


def made_up_text(rng, lang, words):
    """Random syllables in the manner of a language; invented for the tests."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """Small made-up documents with copies, near copies, nulls, odd characters and long texts."""
    rng = random.Random(5)
    out = []
    for i in range(60):
        lang = "en de fr".split()[i % 3]
        out.append([i, made_up_text(rng, lang, rng.choice([3, 30, 120])), lang, f"s{i % 4}"])
    texts = [r[1] for r in out]
    shared = made_up_text(rng, "en", 60)
    extra = [
        texts[2], texts[2], texts[2], texts[5] + " und", "und " + texts[5],
        f"{texts[8]} {shared} {texts[11]}", f"{shared}\n{texts[14]}", shared * 2,
        None, "", "   ", "?!", "a" * 700, "x\x00y  z é é \U0001f600", made_up_text(rng, "de", 6000),
        "One <|endoftext|>  two   three\t\n\n four's", "<|ENDOFTEXT|> Σίσυφος ΣΑΣ", "DON'T!! stop,,, (a1b2) 12 345",
    ]
    out += [[100 + i, text, None if i % 2 else "en", None] for i, text in enumerate(extra)]
    return [(*r, "mine", 1) for r in out]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
