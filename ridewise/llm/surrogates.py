"""Replace personal data by invented data of the same kind.

Equal entities get equal replacements in all documents and different entities
different ones, so texts stay readable and who is who can still be followed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.llm.common import stored

# Titles before a name, with or without a full stop; most tell the gender.
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος")
OTHER_TITLES = ("Dr", "Prof", "Professor", "Doctor")
TITLES = FEMALE_TITLES + MALE_TITLES + OTHER_TITLES
NAMES = ("family", "female", "given", "male")  # kinds of names; "given" is a first name of unknown gender

# Syllables of invented names, and what ends a woman's, a man's, a family and any first name.
SYLLABLES = {
    "latin": ("ba be da do fe ga ka ke la li ma mo ne ra ro so".split(), ("lina", "rin", "ker", "mi")),
    "cyrillic": ("ба бе да до фе га ка ке ла ли ма мо не ра ро со".split(), ("лина", "рин", "енко", "ми")),
    "greek": ("βα βε δα δο φε γα κα κε λα λι μα μο νε ρα ρο σο".split(), ("λινα", "ρινος", "ιδης", "μι")),
}

# Repeated groups give nothing back (++): Java's matcher would otherwise recurse once a letter.
REST = r"(?:\p{L}|['-](?!s(?!\p{L}))(?=\p{L}))++"  # of a name after its capital

# What is looked for; the first pattern that matches an entity whole names its kind.
PATTERNS = {
    "email": r"(?<![\p{L}\d_.%+-])[\p{L}\d_.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}\d{0,3}(?!\d)",
    "iban": r"(?<![A-Z\d])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?![A-Z\d])",
    "secret": r"(?<![A-Za-z\d])(?:(?=[A-Fa-f]*\d)[A-Fa-f\d]{32,64}|AKIA[A-Z\d]{16}|gh[pousr]_[A-Za-z\d]{36,}|sk-[A-Za-z\d]{20,})(?![A-Za-z\d])",
    # A name ends before a genitive 's.
    "name": rf"(?=[{''.join(sorted({t[0] for t in TITLES}))}])(?<!\p{{L}})(?:(?:{'|'.join(TITLES)})\.? )++\p{{Lu}}{REST}(?: \p{{Lu}}{REST})?",
}


def _one_of(*kinds: str) -> str:
    return "|".join(f"(?:{PATTERNS[kind]})" for kind in kinds)


# Any of them, in their order.  Most places in a text are ruled out by one character, which is
# much cheaper than trying every pattern: after a small letter only numbers and accounts begin.
NUMBERS = rf"(?=[+(\d])(?:{_one_of('ip', 'phone', 'ssn', 'card')})|(?=[A-Z])(?:{_one_of('iban')})"
ANY = f"(?<![a-z])(?:{_one_of('email')}|{NUMBERS}|{_one_of('secret', 'name')})|{NUMBERS}"
COUNTRY = r"\A\+\d{1,3}(?=[ .(-])"  # of a phone number
PARTS = "array<struct<kind:string,value:string>>"


def parts_of(entity: Column) -> Column:
    """What is replaced apart: a name's words, of which a title stays; else the whole."""
    kind = F.lit("name")
    for name in reversed(list(PATTERNS)[:-1]):
        kind = F.when(entity.rlike(rf"\A(?:{PATTERNS[name]})\z"), name).otherwise(kind)
    words = F.split(entity, " ")
    bare = F.transform(words, lambda word: F.rtrim(word, F.lit(".")))
    has = lambda titles: F.arrays_overlap(bare, F.array(*map(F.lit, titles)))
    gender = F.when(has(FEMALE_TITLES), "female").when(has(MALE_TITLES), "male").otherwise("given")
    named = F.transform(
        words,
        lambda word, i: F.struct(
            F.when(i == F.size(words) - 1, "family").when(F.get(bare, i).isin(*TITLES), "title").otherwise(gender).alias("kind"),
            word.alias("value"),
        ),
    ).cast(PARTS)
    whole = F.array(F.struct(kind.alias("kind"), entity.alias("value"))).cast(PARTS)
    return F.when(kind == "name", named).otherwise(whole)


def normal_form(kind: Column, value: Column) -> Column:
    """What all spellings of one entity have in common: capitals and separators do not count."""
    country = F.regexp_extract(value, COUNTRY, 0)
    digits = F.regexp_replace(F.substring(value, F.length(country) + 1, F.length(value)), r"\D", "")
    return (
        F.when(kind.isin(*NAMES), F.initcap(F.lower(value)))
        .when(kind == "email", F.lower(value))
        .when(kind == "phone", F.concat_ws(" ", F.when(country != "", country), digits))
        .when(kind.isin("card", "ssn", "iban"), F.regexp_replace(value, "[ -]", ""))
        .otherwise(value)
    )


def _name_as_written(name: Column, new: Column) -> Column:
    return F.when((name == F.upper(name)) & (F.length(name) > 1), F.upper(new)).otherwise(new)


def as_written(kind: Column, written: Column, new: Column) -> Column:
    """The surrogate of a normal form, with the capitals or separators of one mention."""
    mark = "[^A-Za-z0-9]"
    signs = F.regexp_replace(new, mark, "")

    def sign(char: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(written, F.lit(1), i + 1), mark, ""))
        return F.when(char.rlike(mark), char).otherwise(F.substring(signs, before, F.lit(1)))

    spaced = F.array_join(F.transform(F.split(written, ""), sign), "")
    return (
        F.when(kind.isin(*NAMES), _name_as_written(written, new))
        .when(kind.isin("phone", "card", "ssn", "iban"), spaced)
        .otherwise(new)
    )


def _draw(seed: Column, i: Column | int, below: int) -> Column:
    """The ``i``-th number below ``below`` from a keyed hash in hex."""
    return F.conv(F.substring(seed, (F.lit(i) if isinstance(i, int) else i) % 60 + 1, F.lit(4)), 16, 10).cast("int") % below


def _same_format(value: Column, seed: Column) -> Column:
    """Each digit and letter replaced by another of its class; the rest stays."""
    classes = ["0123456789", "abcdef", "ABCDEF", "ghijklmnopqrstuvwxyz", "GHIJKLMNOPQRSTUVWXYZ"]

    def other(char: Column, i: Column) -> Column:
        # A hash has digits for 60 characters; the place is added for longer values.
        draw = _draw(seed, i, 9973) + F.floor(i / 60).cast("int") * 31
        new = char
        for letters in classes:
            new = F.when(F.lit(letters).contains(char), F.substring(F.lit(letters), draw % len(letters) + 1, F.lit(1))).otherwise(new)
        return new

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _name(value: Column, kind: Column, seed: Column, attempt: Column) -> Column:
    """An invented name of the same gender and script; later attempts are longer."""
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    name = F.lit(None).cast("string")
    for letters, (syllables, endings) in SYLLABLES.items():
        parts = F.array(*map(F.lit, syllables))
        stem = F.array_join(F.transform(F.sequence(F.lit(1), attempt + 2), lambda i: F.get(parts, _draw(seed, i * 3, len(syllables)))), "")
        ending = F.when(kind == "female", endings[0]).when(kind == "male", endings[1]).when(kind == "given", endings[3]).otherwise(endings[2])
        name = F.when(script == letters, F.initcap(F.concat(stem, ending))).otherwise(name)
    return name


def seed_of(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """The keyed hash from which a value's n-th surrogate is drawn."""
    return F.sha2(F.concat_ws("\n", F.lit(key), kind, value, attempt.cast("string")), 256)


def surrogate(kind: Column, value: Column, seed: Column, attempt: Column) -> Column:
    """The replacement of a value.  ``seed`` is a column, so that it is not hashed anew for each letter."""
    octets = F.concat_ws(".", *((_draw(seed, 5 * i, 254) + 1).cast("string") for i in range(4)))
    ending = F.regexp_extract(value, r"\.[^.]+\z", 0)  # of an address
    address = F.concat(_same_format(F.regexp_replace(value, r"\.[^.]+\z", ""), seed), ending)
    country = F.regexp_extract(value, COUNTRY, 0)
    phone = F.concat(country, _same_format(F.substring(value, F.length(country) + 1, F.length(value)), seed))
    return (
        F.when(kind == "title", value)
        .when(kind == "email", address)
        .when(kind == "ip", octets)
        .when(kind == "phone", phone)
        .when(kind.isin(*NAMES), _name(value, kind, seed, attempt))
        .otherwise(_same_format(value, seed))
    )


def surrogate_table(entities: DataFrame, key: str, attempts: int = 20) -> DataFrame:
    """``kind, value, surrogate`` for each distinct entity, no two alike.

    Where values of a kind draw the same surrogate, or one that is itself a value
    in the corpus, all but the first draw again.  The checks are joins and
    aggregates over the distinct entities.  A value for which ``attempts`` draws
    fail stops the job, rather than let two entities become one.
    """
    named = stored(entities.groupBy("kind", "value").agg(F.lit(0).alias("attempt")), "entities")
    real = named.where("kind <> 'title'").select(F.col("kind").alias("_kind"), F.col("value").alias("_value"))
    for _ in range(attempts):
        seeded = named.withColumn("seed", seed_of(F.col("kind"), F.col("value"), key, F.col("attempt")))
        drawn = seeded.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("seed"), F.col("attempt")))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "value"))
        taken = (F.col("kind") == F.col("_kind")) & (F.col("surrogate") == F.col("_value"))
        checked = stored(
            drawn.withColumn("turn", first)
            .join(real, taken, "left")
            .withColumn("clash", (F.col("kind") != "title") & ((F.col("turn") > 1) | F.col("_value").isNotNull()))
            .select("kind", "value", "attempt", "surrogate", "clash"),
            "surrogates",
        )
        if checked.where("clash").isEmpty():
            return checked.select("kind", "value", "surrogate")
        named = checked.select("kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))
    raise ValueError(f"no distinct surrogates after {attempts} attempts")


def _one_per_first_name(table: DataFrame) -> DataFrame:
    """``table`` where a first name of unknown gender is replaced as where its gender is told."""
    told = F.min(F.when(F.col("kind").isin("female", "male"), F.col("surrogate"))).over(Window.partitionBy("value"))
    return table.withColumn("surrogate", F.when(F.col("kind") == "given", F.coalesce(told, "surrogate")).otherwise(F.col("surrogate")))


def _mentions(names: Column) -> Column:
    """A pattern of the whole words that are one of ``names``, the longest first; null without names."""
    longest = F.reverse(F.array_sort(F.transform(names, lambda n: F.struct(F.length(n["value"]), n["value"].alias("value")))))
    return F.when(F.size(names) > 0, F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(longest["value"], "|"), F.lit(r")(?!\p{L})")))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text, n_replaced``.

    ``key`` is a secret; the same key gives the same replacements in later runs,
    as far as no clash forces another draw.  E-mail and IP addresses, phone, card,
    account and social security numbers, access keys and names after a title are
    replaced, and so is every other mention of such a name in the same document, even
    as a common word with a capital.  Spellings of one entity that differ in capitals or
    separators get the same replacement, written the same way.  Titles, separators, lengths, capitals and
    endings of addresses stay.
    A null text stays null with no replacement; rows repeated in full are treated
    alike.  Other columns are ignored.

    Only texts with something to replace are joined to their replacements; all others
    pass through as they are read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    has_any = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    personal = stored(rows.where(has_any), "personal-texts")
    found = stored(
        personal.select("row_key", F.posexplode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("place", "entity"))
        .distinct()
        .select("row_key", "place", F.posexplode(parts_of(F.col("entity"))).alias("part", "p"))
        .select("row_key", "place", "part", "p.kind", F.col("p.value").alias("written"))
        .withColumn("value", normal_form(F.col("kind"), F.col("written"))),
        "personal-data",
    )
    table = _one_per_first_name(surrogate_table(found.select("kind", "value"), key))
    forms = F.array_distinct(F.array("written", F.upper("written"), "value"))
    name = F.when(
        F.col("kind").isin(*NAMES),
        F.transform(forms, lambda form: F.struct("kind", form.alias("value"), _name_as_written(form, F.col("new")).alias("surrogate"))),
    )
    replaced = (
        found.join(table.withColumnRenamed("surrogate", "new"), ["kind", "value"])
        .withColumn("surrogate", as_written(F.col("kind"), F.col("written"), F.col("new")))
        .groupBy("row_key", "place")
        .agg(
            F.array_join(F.array_sort(F.collect_list(F.struct("part", "surrogate")))["surrogate"], " ").alias("surrogate"),
            F.flatten(F.collect_list(name)).alias("names"),
        )
        .groupBy(F.col("row_key").alias("_key"))
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "surrogate")))["surrogate"].alias("surrogates"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names"),
        )
        .withColumn("mentions", _mentions(F.col("names")))
    )
    joined = personal.join(replaced, F.col("row_key") == F.col("_key")).withColumn("between", F.split("text", ANY, -1))

    def renamed(kept: Column) -> Column:
        new = F.transform(
            F.regexp_extract_all(kept, F.col("mentions"), F.lit(0)),
            lambda word: F.get(F.filter("names", lambda n: n["value"] == word), F.lit(0))["surrogate"],
        )
        rest = F.split(kept, F.col("mentions"), -1)
        return F.array_join(F.flatten(F.zip_with(rest, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")

    again = F.aggregate(
        "between", F.lit(0), lambda n, kept: n + F.size(F.regexp_extract_all(kept, F.col("mentions"), F.lit(0)))
    )
    between = F.when(F.col("mentions").isNull(), F.col("between")).otherwise(F.transform("between", renamed))
    rebuilt = F.array_join(
        F.flatten(F.zip_with(between, "surrogates", lambda kept, new: F.array(kept, F.coalesce(new, F.lit(""))))), ""
    )
    changed = joined.select(
        "doc_id",
        rebuilt.alias("text"),
        (F.size("surrogates") + F.when(F.col("mentions").isNull(), 0).otherwise(again)).cast("long").alias("n_replaced"),
    )
    return changed.unionByName(rows.where(~has_any).select("doc_id", "text", F.lit(0).cast("long").alias("n_replaced")))
