"""Personal data replaced by surrogates of the same kind.

Every detected entity gets one keyed replacement of its own shape, wherever it
occurs: digits become digits, letters become letters of the same script and
case, names keep the gender of their title. It is drawn for the entity's normal
form and written the way each mention is, so different spellings of a number,
an e-mail address or a name still mean the same one. Replacements are drawn
again until no two entities share one and none is an entity of the corpus. So
who is who stays readable, and nobody is named. Runs on DataFrame expressions only.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import own_exchange
from logwarden.sources.tables import read_table

# Forms of phone numbers; longer ones stand before those that would match their beginning.
PHONES = (
    r"\+\d{1,3}[ .-]?(?:\(0\) ?)?\d{1,2}(?:[ .-]\d{2}){3,4}",  # +33 1 23 45 67 89, +45 12 34 56 78
    r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3}(?:[ .-]\d{2}){2}",  # +7 912 345-67-89
    r"\+\d{1,3}[ .-]?(?:\(0\) ?)?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{2,5}",  # +1 (555) 123-4567, +1.555.123.4567
    r"\(\d{3}\) ?\d{3}[ .-]\d{4}",  # (555) 123-4567
    r"(?<![\d.,+-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![.-]?\d)",  # 555-123-4567
    r"(?<![\d.,+-])\(?0\d{1,4}\)?(?: ?/ ?|[ -])\d{3,4}[ -]?\d{2,5}(?![.-]?\d)",  # 030 1234567, 020 7946 0958
    r"(?<![\d.,+-])0\d(?:[ .-]\d{2}){4}(?![.-]?\d)",  # 01 23 45 67 89
)
# A name of one piece: Smith, McDonald, O'Brien, Smith-Jones, SMITH.
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:['’-]\p{Lu}\p{L}+)*(?!\p{L})"
# In order of precedence: where two kinds could start at one place, the first wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)",
    "phone": rf"(?=[+(\d])(?:{'|'.join(PHONES)})(?!\d)",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": r"(?<!\p{L})(?:Mrs?|Ms|Miss|Herr|Frau|Mme|Señora?|Dr|Prof|Господин|Госпожа)\.? "
            rf"{NAME}(?: {NAME})?",
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
NAME_FORM = "^(fe)?male "
FEMALE_TITLE = "^(Mrs|Ms|Miss|Frau|Mme|Señora|Госпожа)"
# First names by gender (female, male) and script.
FIRST_NAMES = {
    ("female", "latin"): ("Ada", "Clara", "Elena", "Greta", "Ines", "Julia", "Laura", "Nora", "Rosa", "Vera"),
    ("male", "latin"): ("Adam", "Bruno", "David", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Paul"),
    ("female", "cyrillic"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Юрий"),
}
# Numbers and addresses keep their length for so many draws.
SAME_LENGTH_DRAWS = 4
LETTERS = {"latin": ("bcdfghklmnprstvz", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу")}


def _draw(key: str, value: Column, attempt: Column, place: Column, size: int) -> Column:
    """A number below ``size``, fixed by key, value, attempt and place."""
    return F.pmod(F.xxhash64(F.sha2(F.concat_ws("\n", F.lit(key), value, attempt.cast("string")), 256), place),
                  F.lit(size)).cast("int")


def _same_shape(key: str, value: Column, attempt: Column) -> Column:
    """Other digits for digits and other letters for letters; the rest, such as dots and dashes, stays."""
    def other(char: Column, place: Column) -> Column:
        pick = lambda symbols: F.substr(F.lit(symbols), _draw(key, value, attempt, place, len(symbols)) + 1, F.lit(1))
        cyrillic, latin = "".join(LETTERS["cyrillic"]), "".join(LETTERS["latin"])
        lower = F.when(char.rlike(r"\p{IsCyrillic}"), pick(cyrillic)).otherwise(pick(latin))
        return (F.when(char.rlike(r"\d"), pick("0123456789")).when(char.rlike(r"\p{Lu}"), F.upper(lower))
                .when(char.rlike(r"\p{L}"), lower).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _more(key: str, value: Column, attempt: Column, symbols: str) -> Column:
    """Three more characters with every attempt, so that no number of entities uses up what can be drawn."""
    pick = lambda i: F.substr(F.lit(symbols), _draw(key, value, attempt, -i, len(symbols)) + 1, F.lit(1))
    return F.when(attempt > 0, F.array_join(F.transform(F.sequence(F.lit(1), 3 * attempt), pick), "")).otherwise("")


def _email(key: str, value: Column, attempt: Column) -> Column:
    """A local part of the same shape, longer after clashes, at a domain that is reserved for examples."""
    return F.concat(_same_shape(key, F.substring_index(value, "@", 1), attempt),
                    _more(key, value, attempt, "".join(LETTERS["latin"])), F.lit("@example.org"))


def _number(key: str, value: Column, attempt: Column) -> Column:
    """Other digits in the same places; digits are added only if the places don't suffice for all numbers."""
    return F.concat(_same_shape(key, value, attempt), _more(key, value, attempt - SAME_LENGTH_DRAWS, "0123456789"))


def _address(key: str, value: Column, attempt: Column) -> Column:
    """An address of the private range 10.0.0.0/8, or of the IPv6 range for documentation if that one is full."""
    parts = [_draw(key, value, attempt, F.lit(i), 256).cast("string") for i in range(3)]
    groups = [F.lower(F.hex(_draw(key, value, attempt, F.lit(i), 1 << 16))) for i in range(6)]
    return F.when(attempt < SAME_LENGTH_DRAWS, F.concat_ws(".", F.lit("10"), *parts)).otherwise(
        F.concat_ws(":", F.lit("2001:db8"), *groups))


def _surname(key: str, value: Column, attempt: Column) -> Column:
    """An invented surname in the script of the name."""
    def in_script(script: str) -> Column:
        consonants, vowels = LETTERS[script]
        letters = [F.substr(F.lit(s), _draw(key, value, attempt, F.lit(i), len(s)) + 1, F.lit(1))
                   for i, s in enumerate((consonants, vowels) * 3, 1)]
        return F.concat(F.initcap(F.concat(*letters)), _more(key, value, attempt, consonants + vowels))

    return F.when(value.rlike(r"\p{IsCyrillic}"), in_script("cyrillic")).otherwise(in_script("latin"))


def _first_name(key: str, form: Column) -> Column:
    """A first name of the gender and script of a name's normal form."""
    pick = lambda gender, script: F.get(F.array(*map(F.lit, FIRST_NAMES[gender, script])), _draw(
        key, form, F.lit(0), F.lit(0), len(FIRST_NAMES[gender, script])))
    gendered = lambda script: F.when(form.startswith("female "), pick("female", script)).otherwise(pick("male", script))
    return F.when(form.rlike(r"\p{IsCyrillic}"), gendered("cyrillic")).otherwise(gendered("latin"))


def _whole(value: Column, kind: str) -> Column:
    return value.rlike(f"^(?:{PATTERNS[kind]})$")


def _normal_form(value: Column) -> Column:
    """What all spellings of an entity have in common.

    E-mail addresses in lower case, numbers as digits (of North American phone
    numbers, those after the country code), names as gender and names.
    """
    gender = F.when(value.rlike(FEMALE_TITLE), F.lit("female")).otherwise(F.lit("male"))
    digits = F.regexp_replace(value, r"\D", "")
    return (F.when(_whole(value, "email"), F.lower(value)).when(_whole(value, "address"), value)
            .when(_whole(value, "name"), F.concat_ws(" ", gender, F.initcap(F.regexp_replace(value, r"^\S+ ", ""))))
            .when(_whole(value, "phone"), F.regexp_replace(digits, r"^1(?=\d{10}$)", "")).otherwise(digits))


def _surrogate(key: str, form: Column, attempt: Column) -> Column:
    return (F.when(_whole(form, "email"), _email(key, form, attempt))
            .when(_whole(form, "address"), _address(key, form, attempt))
            .when(form.rlike(NAME_FORM), _surname(key, form, attempt)).otherwise(_number(key, form, attempt)))


def _written_like(key: str, value: Column, form: Column, surrogate: Column) -> Column:
    """The surrogate of a normal form in the format of one mention."""
    cased = (F.when(value == F.upper(value), F.upper(surrogate))
             .when(value.rlike(r"^\p{Lu}"), F.initcap(surrogate)).otherwise(surrogate))
    words = F.split(value, " ")
    name = F.concat_ws(" ", F.when(F.size(words) > 2, _first_name(key, form)), surrogate)
    capitals = F.get(words, F.size(words) - 1).rlike(r"^[^\p{Ll}]+$")
    named = F.concat_ws(" ", F.get(words, F.lit(0)), F.when(capitals, F.upper(name)).otherwise(name))
    # A country code that the normal form leaves out stays.
    code = F.when(F.length(F.regexp_replace(value, r"\D", "")) > F.length(form), F.lit("1")).otherwise("")
    number = F.array_join(F.zip_with(
        F.split(value, r"\d"), F.split(F.concat(code, surrogate), ""),
        lambda gap, digit: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(digit, F.lit("")))), "")
    return (F.when(form.contains("@"), cased).when(form.rlike(NAME_FORM), named)
            .when(form.contains("."), surrogate).otherwise(number))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value, surrogate`` for distinct normal forms: no surrogate twice, and none that is itself an entity.

    That of a name is a surname, so people stay apart where only surnames are given.

    Clashes are drawn again, round by round; the smaller value keeps its draw.
    Later draws are longer, so the rounds end however many entities share a shape.
    """
    drawn = values.select("value", F.lit(0).alias("attempt"))
    while True:
        drawn = drawn.withColumn("surrogate", _surrogate(key, F.col("value"), F.col("attempt"))).checkpoint()
        taken = drawn.groupBy("surrogate").agg(F.min("value").alias("keeper"))
        real = values.select(F.when(F.col("value").rlike(NAME_FORM), F.substring_index("value", " ", -1)).otherwise(
            F.col("value")).alias("surrogate"), F.lit(True).alias("real")).distinct()
        judged = drawn.join(taken, "surrogate").join(real, "surrogate", "left").withColumn(
            "clash", F.col("real").isNotNull() | (F.col("value") != F.col("keeper")))
        if judged.where("clash").isEmpty():
            return drawn.select("value", "surrogate")
        drawn = judged.select("value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_entities``: every text with surrogates for its personal data.

    The same key gives the same surrogates for the same corpus. People are found
    by a title before their name; names without one stay. A surname alone
    means the person of that surname and gender whom the text also names in full,
    if there is just one. Null texts stay
    null, texts without entities stay as they are, repeated rows are treated alike.
    """
    text = F.col("text").cast("string")
    rows = docs.select("doc_id", text.alias("text"))
    holding = rows.where(text.rlike(ENTITY)).select(
        "doc_id", F.split("text", ENTITY, -1).alias("gaps"),
        F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)).alias("values")).withColumn(
        "row", F.xxhash64("doc_id", "gaps", "values")).checkpoint()
    said = holding.select("row", F.explode(F.array_distinct("values")).alias("value")).withColumn(
        "form", _normal_form(F.col("value")))
    full = F.when(F.col("form").rlike(r"^(fe)?male \S+ \S"), F.col("form"))
    mentions = said.groupBy("row", F.regexp_replace("form", r"^((?:fe)?male )\S+ (?=\S)", "$1").alias("short")).agg(
        F.collect_set(F.struct("value", "form")).alias("said"), F.min(full).alias("one"), F.max(full).alias("other")
    ).select("row", "short", F.when(F.col("one") == F.col("other"), F.col("one")).alias("person"), F.inline("said")).select(
        "row", "value", F.when(F.col("form") == F.col("short"), F.coalesce("person", "form")).otherwise(
            F.col("form")).alias("form")).checkpoint()
    found = surrogates(mentions.select(F.col("form").alias("value")).distinct().checkpoint(), key)
    by_text = mentions.join(found.withColumnRenamed("value", "form"), "form").select(
        "row", "value", _written_like(key, F.col("value"), F.col("form"), F.col("surrogate")).alias("surrogate")).groupBy(
        own_exchange(F.col("row")).alias("row")).agg(
        F.map_from_entries(F.collect_set(F.struct("value", "surrogate"))).alias("new"))
    parts = F.zip_with("gaps", "values", lambda gap, value: F.concat(
        gap, F.coalesce(F.element_at("new", value), F.lit(""))))
    replaced = holding.join(by_text, "row").select(
        "doc_id", F.array_join(parts, "").alias("text"), F.size("values").cast("long").alias("n_entities"))
    return rows.where(~F.coalesce(text.rlike(ENTITY), F.lit(False))).select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_entities")).union(replaced)


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The whole ``documents`` table with surrogates for personal data.

    Whoever knows the key can tell which surrogate stands for whom. Without one,
    a random key is used and thrown away.
    """
    return replace_personal_data(read_table(spark, data_dir, "documents"), key or secrets.token_hex(32))
