"""Personal data replaced by surrogates that keep its kind, form and identity.

Every person, address, number or secret gets one surrogate wherever and however it is written, so that
mentions still refer to each other, and no two share one. Surrogates follow from a secret key: without it they
can't be traced back, and with it a later run gives the same ones. Only where two identities draw the same surrogate,
of some millions at least, can new data change the one that a value had.

All patterns take time in proportion to a text's length: runs of characters are matched from their beginning alone, and
repeated groups never give back what they took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.session import cut_lineage

# Secrets are found by the word that they are assigned to. Passwords may hold any character. Other unquoted
# values end where code goes on, and after a colon they need a digit, as plain words follow it in prose.
QUOTED = r"""["']?\h*(?:=>|[:=]{1,2})\h*(?:"[^"\r\n]+"|'[^'\r\n]+')"""
PASSWORD = r"(?i:password|passwd|passphrase|pwd)"
TOKEN = r"(?i:token|secret|credential|(?:api|access|private|secret|auth)[_-]?key)"
TOKEN_VALUE = r"[\w.+/=~*-]+"
HEX_GROUP = "[0-9A-Fa-f]{1,4}"

# What counts as an entity, by kind. A titled name is a form of address and one to three capitalised words.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++",
    "secret": rf"\bAKIA[0-9A-Z]{{16}}\b|(?:{PASSWORD}|{TOKEN}){QUOTED}|{PASSWORD}[\"']?\h*(?:=>|[:=]{{1,2}})\h*\S+"
    rf"|{TOKEN}[\"']?\h*(?:(?:=>|:?={{1,2}})\h*|:\h*(?=[^\s:0-9]*+[0-9])){TOKEN_VALUE}",
    "address": r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b",
    "long address": rf"(?<![\w:])(?=[A-Fa-f:]*+[0-9])(?:(?:{HEX_GROUP}:){{7}}{HEX_GROUP}|(?:{HEX_GROUP}:){{1,6}}(?::{HEX_GROUP}){{1,6}})(?![\w:])",
    "account": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"\b[0-9]{4}(?:[ -]?[0-9]{4}){3}\b",
    "phone": r"(?<!\w)\+[1-9](?:[ .()-]{0,2}[0-9]){7,14}+(?![0-9])|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b|\b[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}\b",
    "insurance number": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "name": r"\b(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Señora?|Sr|Sra|Madame|Monsieur|Г-н|Г-жа)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+){0,2}",
}
ENTITY = "(?U)" + "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
# A secret's value, without the word it is assigned to and the signs around it.
SECRET_VALUE = rf"(?Us)^((?:(?:{PASSWORD}|{TOKEN})[\"']?\h*[:=])?[^\p{{L}}\p{{N}}]*+)((?:.*[\p{{L}}\p{{N}}])?)(.*)$"
HEXADECIMAL = "^(?=.*[0-9])(?=.*[a-f])[0-9a-f]{16,}$"
# Country codes of phone numbers: those of one and two digits; all others have three.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}) ?"
FEMALE_TITLE = r"^(?:Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Г-жа)\b"

# Given names by gender and script, and syllables that family names are put together from.
GIVEN_NAMES = {
    ("female", "latin"): ["Ada", "Bea", "Clara", "Dora", "Elsa", "Flora", "Greta", "Hilda"],
    ("male", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Georg", "Hugo"],
    ("female", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Зоя", "Ирина", "Нина", "Ольга"],
    ("male", "cyrillic"): ["Антон", "Борис", "Глеб", "Денис", "Егор", "Иван", "Олег", "Павел"],
}
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "ru", "sa", "te", "vi", "wo", "ya", "zu"],
    "cyrillic": ["ба", "де", "фи", "го", "ку", "ла", "ме", "ни", "по", "ру", "са", "те", "ви", "во", "жа", "зу"],
}


def _letters(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# What characters are redrawn from, by the first pattern that they match. Letters of scripts without an
# alphabet here become Latin ones, so that none of the real value stays.
ALPHABETS = {
    "[0-9]": "0123456789",
    r"[\p{IsLatin}&&\p{Lu}]": _letters("A", "Z"),
    r"\p{IsLatin}": _letters("a", "z"),
    r"[\p{IsCyrillic}&&\p{Lu}]": _letters("А", "Я"),
    r"\p{IsCyrillic}": _letters("а", "я"),
    r"[\p{IsGreek}&&\p{Lu}]": _letters("Α", "Ρ"),
    r"\p{IsGreek}": _letters("α", "ω"),
    r"\p{IsHan}": _letters("\u4e00", "\u4eff"),
    r"\p{IsHiragana}": _letters("\u3042", "\u3093"),
    r"\p{IsKatakana}": _letters("\u30a2", "\u30f3"),
    r"\p{IsHangul}": _letters("\uac00", "\uacff"),
    r"\p{IsArabic}": _letters("\u0627", "\u063a"),
    r"\p{IsHebrew}": _letters("\u05d0", "\u05ea"),
    r"\p{IsDevanagari}": _letters("\u0915", "\u0928"),
    r"\p{IsBengali}": _letters("\u0995", "\u09a8"),
    r"\p{IsThai}": _letters("\u0e01", "\u0e2e"),
    r"\p{IsGeorgian}": _letters("\u10d0", "\u10f0"),
    r"[\p{IsArmenian}&&\p{Lu}]": _letters("\u0531", "\u0556"),
    r"\p{IsArmenian}": _letters("\u0561", "\u0586"),
    r"\p{L}": _letters("a", "z"),
    r"\p{N}": "0123456789",
}
# Syllables that follow a given name, so that there are some hundred thousand for each gender and script.
GIVEN_SYLLABLES = 4
# Draws after which surrogates become longer with each further one, as those of the same length may be used up.
DRAWS_OF_SAME_LENGTH = 4


def entities(text: str) -> Column:
    """The entities of a text in order, repeated ones too."""
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(ENTITY), F.lit(0))


def identities(entity: str) -> Column:
    """What an entity refers to, as an array of (kind, value) that all its mentions share, however they are written.

    The letter case of addresses, the separators and country codes of numbers and the words that secrets are
    assigned to don't count. A person has one part for each given name and one for the family name, so that
    'Frau Anna Kern' and 'Frau Kern' stay the same family. Values without letters or digits, such as masked
    passwords, hide nothing and have no part.
    """
    whole = F.col(entity)
    part = lambda kind, value: F.struct(kind.alias("kind"), value.alias("value"))
    one = lambda kind, value: F.array(part(F.lit(kind), value))
    is_a = lambda *kinds: whole.rlike("(?U)^(?:" + "|".join(PATTERNS[kind] for kind in kinds) + ")$")
    names = F.slice(F.split(whole, " "), F.lit(2), F.size(F.split(whole, " ")))
    gender = F.when(whole.rlike(FEMALE_TITLE), "female").otherwise("male")
    persons = F.transform(names, lambda name, i: part(F.when(i == F.size(names) - 1, "family").otherwise(gender), name))
    found = (
        F.when(is_a("email"), one("email", F.lower(whole)))
        .when(is_a("secret"), one("secret", F.regexp_extract(whole, SECRET_VALUE, 2)))
        .when(is_a("address"), one("address", whole))
        .when(is_a("long address"), one("long address", F.lower(whole)))
        .when(is_a("account"), one("account", F.regexp_replace(whole, " ", "")))
        .when(is_a("card", "phone", "insurance number"), one("number", F.regexp_replace(F.regexp_replace(whole, COUNTRY_CODE, ""), "[^0-9]", "")))
        .otherwise(persons)
    )
    return F.filter(found, lambda x: x["value"].rlike(r"[\p{L}\p{N}]"))


def surrogate(kind: str, value: str, key: str, draw: int = 0) -> Column:
    """The replacement of an identity under `key`: the same kind and form with other digits, letters or names."""
    kind, value = F.col(kind), F.col(value)
    digest = F.sha2(F.concat_ws("|", F.lit(f"{key}|{draw}"), kind, value), 512)
    longer = max(draw - DRAWS_OF_SAME_LENGTH + 1, 0)
    number = lambda place, size: F.pmod(F.xxhash64(digest, place), F.lit(size)).cast("int")
    pick = lambda alphabet, place: F.substring(F.lit(alphabet), number(place, len(alphabet)) + 1, F.lit(1))
    hexadecimal = (kind == "long address") | (kind == "secret") & value.rlike(HEXADECIMAL)

    def character(c: Column, i: Column) -> Column:
        # Marks go with the letters that they belonged to.
        new = F.when(hexadecimal & c.rlike("[0-9a-f]"), pick("0123456789abcdef", i)).when(c.rlike(r"\p{M}"), "")
        for pattern, alphabet in ALPHABETS.items():
            new = new.when(c.rlike(pattern), pick(alphabet, i))
        return new.otherwise(c)

    # The mark of access keys, the country of accounts and the last part of e-mail addresses stay.
    before = F.when(kind == "secret", F.regexp_extract(value, "^(AKIA)", 1)).when(kind == "account", F.substring(value, 1, 2)).otherwise("")
    after = F.when(kind == "email", F.regexp_extract(value, r"(\.[^.]*)$", 1)).otherwise("")
    drawn = F.substring(value, F.length(before) + 1, F.length(value) - F.length(before) - F.length(after))
    redrawn = F.concat(before, F.array_join(F.transform(F.split(F.concat(F.lit("0" * longer), drawn), ""), character), ""), after)

    def syllables(letters: str, count: int) -> Column:
        parts = F.array(*map(F.lit, SYLLABLES[letters]))
        return F.concat(F.lit(""), *(F.get(parts, number(F.lit(place), len(SYLLABLES[letters]))) for place in range(count)))

    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    name = F.when(script == "latin", F.initcap(syllables("latin", 6 + longer))).otherwise(F.initcap(syllables("cyrillic", 6 + longer)))
    for (gender, letters), names in GIVEN_NAMES.items():
        given = F.concat(F.get(F.array(*map(F.lit, names)), number(F.lit(-1), len(names))), syllables(letters, GIVEN_SYLLABLES + longer))
        name = F.when((kind == gender) & (script == letters), given).otherwise(name)

    octets = F.concat_ws(".", *((number(F.lit(place), 254) + 1).cast("string") for place in range(4 + longer)))
    return F.when(kind == "address", octets).when(kind.isin("email", "secret", "number", "account", "long address"), redrawn).otherwise(name)


def written_like(entity: str, kind: str, surrogates: str) -> Column:
    """The surrogates of an entity's parts in the form of this mention."""
    whole, kind, new = F.col(entity), F.col(kind), F.get(surrogates, F.lit(0))
    cased = F.zip_with(F.split(whole, ""), F.split(new, ""), lambda old, c: F.when(old.rlike(r"\p{Lu}"), F.upper(c)).otherwise(c))
    code = F.regexp_extract(whole, f"({COUNTRY_CODE})", 1)
    rest = F.substring(whole, F.length(code) + 1, F.length(whole))
    digits_in = lambda part: F.length(F.regexp_replace(part, "[^0-9]", ""))
    placed = F.transform(
        F.split(rest, ""),
        lambda c, i: F.when(c.rlike("[0-9]"), F.substring(new, digits_in(F.substring(rest, F.lit(1), i)) + 1, F.lit(1))).otherwise(c),
    )
    return (
        F.when(kind == "email", F.array_join(cased, ""))
        .when(kind == "secret", F.concat(F.regexp_extract(whole, SECRET_VALUE, 1), new, F.regexp_extract(whole, SECRET_VALUE, 3)))
        .when(kind.isin("address", "long address"), new)
        .when(kind == "account", F.when(whole.contains(" "), F.trim(F.regexp_replace(new, "(.{4})", "$1 "))).otherwise(new))
        .when(kind == "number", F.concat(code, F.array_join(placed, ""), F.substring(new, digits_in(rest) + 1, F.length(new))))
        .otherwise(F.concat_ws(" ", F.get(F.split(whole, " "), F.lit(0)), surrogates))
    )


def assign_surrogates(found: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for each distinct `entity` that has an identity, with no surrogate given to two identities.

    Of identities that draw the same surrogate, the smallest keeps it and the others draw again with the
    number of the draw added to the key, until none is left.
    """
    parts = cut_lineage(found.select("entity").distinct().select("entity", F.posexplode(identities("entity")).alias("place", "part")).select("entity", "place", "part.*"))
    waiting = cut_lineage(parts.select("kind", "value").distinct())
    settled: DataFrame | None = None
    draw = 0
    while draw == 0 or not waiting.isEmpty():
        drawn = cut_lineage(waiting.withColumn("surrogate", surrogate("kind", "value", key, draw)))
        free = drawn.where("surrogate <> value")
        if settled is not None:
            free = free.join(settled.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        winners = cut_lineage(free.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate"))
        settled = winners if settled is None else settled.unionByName(winners)
        waiting = cut_lineage(waiting.join(winners, ["kind", "value"], "left_anti"))
        draw += 1
    whole = parts.join(settled, ["kind", "value"]).groupBy("entity").agg(
        F.min("kind").alias("kind"), F.sort_array(F.collect_list(F.struct("place", "surrogate")))["surrogate"].alias("surrogates")
    )
    return whole.select("entity", written_like("entity", "kind", "surrogates").alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_entities, text): every document with its personal data replaced by surrogates.

    Null texts stay null and texts without personal data stay as they are. Rows that repeat an id are
    each rewritten on their own text.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    mentions = cut_lineage(texts.select("doc_id", F.explode(F.array_distinct(entities("text"))).alias("entity")))
    replacements = (
        mentions.join(assign_surrogates(mentions, key), "entity", "left")
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_set(F.struct("entity", F.coalesce("surrogate", "entity")))).alias("surrogates"))
    )
    rows = texts.join(replacements, "doc_id", "left").withColumn("entities", F.when(F.col("surrogates").isNotNull(), entities("text")))
    replaced = F.concat(F.transform("entities", lambda entity: F.col("surrogates")[entity]), F.array(F.lit("")))
    between = F.split("text", ENTITY, -1)
    return rows.select(
        "doc_id",
        F.when(F.col("entities").isNull(), 0).otherwise(F.size("entities")).alias("n_entities"),
        F.when(F.col("entities").isNull(), F.col("text"))
        .otherwise(F.array_join(F.zip_with(between, replaced, lambda kept, new: F.concat(kept, new)), ""))
        .alias("text"),
    )
