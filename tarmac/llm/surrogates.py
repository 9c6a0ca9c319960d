"""Replace personal data by made-up values of the same kind and form.

Addresses, numbers, keys and titled names are found by pattern. Every distinct
value gets one surrogate, drawn from a hash under a secret key: digits stay
digits, letters stay letters of their case and script, separators stay, names
keep the gender their title shows. Equal values get equal surrogates in all
documents; a check over all values makes sure that different ones never do and
that no surrogate is a value that really occurs. A family name has one surrogate
whatever title and given name stand before it, so one person stays one person.
Everything is done by built-in functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

KEY_CONF = "spark.tarmac.surrogate.key"

#: Digits that begin a value of their own (ip, national id, card, phone) and so are not the last group of the number before.
_NEXT = r"(?!(?:\d{1,3}\.){3}\d|\d{3}-\d{2}-\d{4}|\d{4}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})(?!\w)|\(?\d{3}\)?[ .-]\d{3}[.-]\d{4})"
#: What each kind of personal data looks like.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,30}\p{L}{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2}(?:[ .-]?" + _NEXT + r"\d{2,4})?(?!\d)|(?<![\w(])\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}(?!\d)",
    "card": r"(?<![\w.])\d{4}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})(?!\w)",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "secret": r"(?<!\w)(?=[0-9a-fA-F]*\d)[0-9a-fA-F]{32,128}(?!\w)|(?<!\w)(?:AKIA|ghp_|sk_live_)\w{16,64}",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?" + _NEXT + r"[A-Z0-9]{1,3})?(?!\w)",
    "name": r"(?<!\p{L})(?:Mrs|Mr|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señora|Señor|Sra|Sr|Господин|Госпожа)\b\.? "
            r"\p{Lu}[\p{Ll}'-]+(?: \p{Lu}[\p{Ll}'-]+)?",
}
#: Patterns are tried in this order at each place; no text is part of two values.
ANY = "|".join(f"(?:{p})" for p in KINDS.values())
#: Titles of women; other titles are taken for men's.
FEMALE = r"^(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа)"
FAMILY_NAME = r"^\p{Lu}[\p{Ll}'-]+$"
#: Given names by gender and script.
GIVEN = {
    ("female", "latin"): ["Anna", "Clara", "Elena", "Emma", "Ida", "Julia", "Laura", "Maria", "Nora", "Paula", "Rosa", "Sara"],
    ("male", "latin"): ["Adam", "David", "Emil", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Simon", "Victor"],
    ("female", "cyrillic"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    ("male", "cyrillic"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Николай", "Павел", "Сергей"],
}
MAX_ATTEMPTS = 50


def _seed(value: Column, attempt: Column, key: str) -> Column:
    """What all pseudo-random numbers for a value come from, the same wherever the value occurs."""
    return F.sha2(F.concat_ws("\u0001", F.lit(key), value, attempt.cast("string")), 256)


def _draw(seed: Column, place: Column) -> Column:
    """A pseudo-random number for a place in a value."""
    return F.conv(F.substring(F.sha2(F.concat_ws("\u0001", seed, place.cast("string")), 256), 1, 8), 16, 10).cast("long")


def _same_form(value: Column, seed: Column, letters: int, first: Column) -> Column:
    """Each letter and digit from place ``first`` on replaced by one of its own sort; of the alphabet the first ``letters``."""
    sorts = [("0", "9", 10), ("a", "z", letters), ("A", "Z", letters), ("а", "я", 32), ("А", "Я", 32)]

    def swap(char: Column, place: Column) -> Column:
        drawn = _draw(seed, place)
        new = F.when(place < first, char)
        for low, high, size in sorts:
            options = F.lit("".join(chr(ord(low) + i) for i in range(size)))
            new = new.when(char.between(low, high), F.substring(options, (F.pmod(drawn, F.lit(size)) + 1).cast("int"), F.lit(1)))
        accented = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), (F.pmod(drawn, F.lit(26)) + 1).cast("int"), F.lit(1))
        return new.when(char.rlike(r"^\p{Lu}$"), F.upper(accented)).when(char.rlike(r"^\p{L}$"), accented).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _family_name(value: Column, attempt: Column, seed: Column) -> Column:
    """A family name made of syllables of the value's script, of more syllables with each further attempt."""
    latin, other = ["ba", "den", "fel", "gor", "ha", "kel", "lin", "mar", "nov", "ren", "sto", "wal"], ["бел", "вор", "гор", "кол", "мар", "нов", "сем", "тар"]
    syllables = F.when(value.rlike(r"\p{IsCyrillic}"), F.array(*map(F.lit, other))).otherwise(F.array(*map(F.lit, latin)))
    drawn = F.transform(F.sequence(F.lit(0), attempt + 3), lambda k: F.get(syllables, F.pmod(_draw(seed, k), F.size(syllables)).cast("int")))
    return F.initcap(F.array_join(drawn, ""))


def _given_name(female: Column, family: Column, nth: Column, key: str) -> Column:
    """The ``nth`` given name (from 0) of a gender beside a family name; after the single ones come double ones and so on."""
    by_script = [F.when(female, F.array(*map(F.lit, GIVEN["female", script]))).otherwise(F.array(*map(F.lit, GIVEN["male", script]))) for script in ("latin", "cyrillic")]
    names = F.when(family.rlike(r"\p{IsCyrillic}"), by_script[1]).otherwise(by_script[0])
    size = F.size(names).cast("long")
    powers = [F.lit(1).cast("long"), size, size * size, size * size * size]
    first = _draw(_seed(family, F.lit(0), key), F.lit(-1))
    parts = [F.when((nth >= power) | F.lit(k == 0), F.get(names, F.pmod(F.floor(nth / power) + (first if k == 0 else 0), size).cast("int")))
             for k, power in enumerate(powers)]
    return F.concat_ws("-", *parts)


def surrogate(value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a family name or of another value at the given attempt, by the kind of data it is."""
    whole = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in KINDS.items()}
    country = F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0))

    def drawn(seed: Column) -> Column:
        octets = F.transform(F.split(value, r"\."), lambda _, i: (F.pmod(_draw(seed, i), F.lit(254)) + 1).cast("string"))
        return F.when(value.rlike(FAMILY_NAME), _family_name(value, attempt, seed)).when(whole["ip"], F.array_join(octets, ".")) \
            .when(value.rlike("^[0-9a-fA-F]{32,}$"), _same_form(value, seed, 6, F.lit(0))) \
            .when(whole["iban"], _same_form(value, seed, 26, F.lit(2))) \
            .when(whole["phone"], _same_form(value, seed, 26, country)) \
            .otherwise(_same_form(value, seed, 26, F.lit(0)))

    # The seed takes a pass over the value, so it is made once and not for every character.
    return F.get(F.transform(F.array(_seed(value, attempt, key)), drawn), 0)


def _draw_distinct(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for distinct family names and other values: no two share a surrogate and none is itself among the values.

    Values whose surrogate is taken draw again; of several that drew the same, the first in order keeps it.
    """
    drawn = stored(values.select("value", surrogate(F.col("value"), F.lit(0), key).alias("surrogate"), F.lit(0).alias("attempt")), "surrogates")
    for attempt in range(1, MAX_ATTEMPTS):
        owner = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "value")).alias("owner"), F.count("*").alias("n"))
        real = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        taken = owner.join(real, "surrogate", "left").where("n > 1 OR real")
        if taken.isEmpty():
            return drawn.select("value", "surrogate")
        again = F.col("real") | (F.col("owner.value") != F.col("value"))
        marked = drawn.join(taken, "surrogate", "left").select("value", "surrogate", "attempt", F.coalesce(again, F.col("owner.value") != F.col("value"), F.lit(False)).alias("again"))
        drawn = stored(marked.select(
            "value", F.when(F.col("again"), surrogate(F.col("value"), F.lit(attempt), key)).otherwise(F.col("surrogate")).alias("surrogate"),
            F.when(F.col("again"), F.lit(attempt)).otherwise(F.col("attempt")).alias("attempt")), "surrogates")
    raise ValueError(f"surrogates still collide after {MAX_ATTEMPTS} attempts")


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for distinct values: no two share a surrogate and none is itself among the values.

    A titled name keeps its title. Its family name has a surrogate of its own, and the given names that occur
    beside one family name are numbered, so that each gets another one of its gender.
    """
    value, words = F.col("value"), F.split("value", " ")
    named, female = value.rlike(f"^(?:{KINDS['name']})$"), value.rlike(FEMALE)
    parts = values.select("value", named.alias("named"), female.alias("female"), F.when(named, F.element_at(words, -1)).otherwise(value).alias("unit"),
                          F.when(named & (F.size(words) > 2), words[1]).alias("given"))
    order = Window.partitionBy("unit", "female").orderBy(F.asc_nulls_last(F.sha2(F.concat(F.lit(key), F.col("given")), 256)))
    parts = stored(parts.withColumn("nth", F.dense_rank().over(order).cast("long") - 1), "name-parts")
    drawn = _draw_distinct(stored(parts.select(F.col("unit").alias("value")).distinct(), "units"), key).withColumnRenamed("value", "unit")
    given = F.when(F.col("given").isNotNull(), _given_name(F.col("female"), F.col("unit"), F.col("nth"), key))
    return parts.join(drawn, "unit").select("value", F.when(F.col("named"), F.concat_ws(" ", F.split("value", " ")[0], given, F.col("surrogate")))
                                            .otherwise(F.col("surrogate")).alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Documents (doc_id, text) with personal data replaced, and n_replaced, the number of replacements.

    Returns doc_id, text and n_replaced. The same ``key`` gives the same surrogates in later runs. Texts
    without personal data come back as they are; null stays null. Only texts with personal data are
    shuffled, to meet their surrogates.
    """
    found = F.coalesce(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), F.array().cast("array<string>"))
    rows = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"), found.alias("values")), "personal-data")
    private = rows.where(F.size("values") > 0)
    values = stored(private.select(F.explode("values").alias("value")).distinct(), "values")
    places = private.select("row", F.posexplode("values").alias("place", "value"))
    replaced = places.join(assign_surrogates(values, key), "value").groupBy("row") \
        .agg(F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("new"))
    pieces = F.zip_with(F.split("text", ANY, -1), F.col("new.surrogate"), lambda kept, new: F.concat(kept, F.coalesce(new, F.lit(""))))
    changed = private.join(replaced.hint("merge"), "row").select("doc_id", F.array_join(pieces, "").alias("text"), F.size("values").alias("n_replaced"))
    return rows.where(F.size("values") == 0).select("doc_id", "text", F.lit(0).alias("n_replaced")).unionByName(changed)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced, under the session's key or else one made for this run."""
    key = spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)
    return replace_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), key)
