"""Keyed surrogates for personal data and secrets in texts.

Entities are found by one pattern and split into parts, such as an address's user and
domain or a person's given name and surname. Each distinct part gets a replacement derived
from a secret key: digits stay digits, letters keep their case, card numbers keep a valid
check digit, and names keep gender and script. The same part gets the same replacement
everywhere, so references stay linked. Replacements that meet each other or a value of the
corpus are derived anew until all are distinct; after a few attempts they grow, so that
a format with few possible values never runs out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.llm.text_columns import bind
from quillstat.session import cut_lineage

FEMALE = r"(?:Mrs|Ms|Miss|Frau|Señora|Madame|Mme|Г-жа|Госпожа)"
MALE = r"(?:Mr|Herr|Señor|Monsieur|Г-н|Господин)"
_PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "secret": r"(?i:password|passwd|pwd|token|secret|api_?key)\s?[=:]\s?\"?[^\s\"]{6,}",
    "cloud_key": r"\bAKIA[0-9A-Z]{16}\b",
    "hex": r"\b(?=[0-9a-f]*[a-f])(?=[0-9a-f]*[0-9])[0-9a-f]{32,64}\b",
    "card": r"\b\d{4}(?:[ -]?\d{4}){3}\b",
    "social": r"\b\d{3}-\d{2}-\d{4}\b",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}\b|\(\d{3}\) ?\d{3}-\d{4}\b|\b\d{3}[.-]\d{3}[.-]\d{4}\b",
    "ip": r"\b(?:\d{1,3}\.){3}\d{1,3}\b",
    "person": rf"\b(?:{FEMALE}|{MALE})\.? \p{{Lu}}\p{{L}}+(?:[ -]\p{{Lu}}\p{{L}}+)?",
}
#: Nothing starts inside a word or number, which also spares most attempts to match.
ENTITY = "(?<![A-Za-z0-9])(?:" + "|".join(f"(?:{p})" for p in _PATTERNS.values()) + ")"
#: Attempts that keep a value's length; each further one adds a character or number.
SAME_LENGTH_ATTEMPTS = 4
_LATIN = "ba de fi go ha ke la mi no pa ri so ta ve lu ne".split()
_CYRILLIC = "ба де фи го ха ке ла ми но па ри со та ве лу не".split()


def _part(kind: Column | str | None, value: Column | str) -> Column:
    return F.struct((F.lit(kind) if not isinstance(kind, Column) else kind).cast("string").alias("kind"),
                    (F.lit(value) if isinstance(value, str) else value).alias("value"))


def _parts(entity: Column) -> Column:
    """Array of (kind, value); parts without a kind stay as they are."""
    def whole(pattern: str) -> Column:
        return entity.rlike(f"^(?:{_PATTERNS[pattern]})$")

    def group(pattern: str, i: int) -> Column:
        return F.regexp_extract(entity, pattern, i)

    secret = r"(?s)^([A-Za-z_]+\s?[=:]\s?\"?)(.*)$"
    person = r"^(\S+ )([^ -]+)(?:([ -])(.+))?$"
    sex = F.when(entity.rlike(f"^{FEMALE}"), "female").otherwise("male")
    return (F.when(whole("secret"), F.array(_part(None, group(secret, 1)), _part("code", group(secret, 2))))
            .when(whole("email"), F.array(_part("user", F.split_part(entity, F.lit("@"), F.lit(1))), _part(None, "@"),
                                          _part("domain", F.lower(F.split_part(entity, F.lit("@"), F.lit(2))))))
            .when(whole("cloud_key"), F.array(_part(None, "AKIA"), _part("code", F.substr(entity, F.lit(5)))))
            .when(whole("hex"), F.array(_part("code", entity)))
            .when(whole("card"), F.array(_part("card", entity)))
            .when(whole("ip"), F.array(_part("ip", entity)))
            .when(whole("person") & (group(person, 4) == ""), F.array(_part(None, group(person, 1)), _part("surname", group(person, 2))))
            .when(whole("person"), F.array(_part(None, group(person, 1)), _part(sex, group(person, 2)), _part(None, group(person, 3)),
                                           _part("surname", group(person, 4))))
            .otherwise(F.array(_part(None, F.regexp_extract(entity, r"^(\+\d{1,3}(?=\D))?", 0)),
                               _part("number", F.regexp_replace(entity, r"^\+\d{1,3}(?=\D)", "")))))


def _replacement(key: str) -> Column:
    """Surrogate of the columns kind, value and attempt."""
    kind, value, attempt = F.col("kind"), F.col("value"), F.col("attempt")
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, attempt), 512)

    def of(stream: Column) -> Column:
        def byte(i: Column) -> Column:
            return F.conv(F.substr(stream, F.pmod(i, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")

        def letter(base: str, n: int, i: Column) -> Column:
            return F.char(F.lit(ord(base)) + F.pmod(byte(i), F.lit(n)))

        def same_format(text: Column) -> Column:
            plain_hex = text.rlike("^[0-9a-f]+$") & (kind == "code")
            # Letters and digits of other scripts become a-z, as does everything in a value that has neither.
            bare = ~value.rlike(r"[\p{L}\p{N}]")
            return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(plain_hex, F.lower(F.hex(F.pmod(byte(i), F.lit(16)))))
                                            .when(c.rlike("[0-9]"), letter("0", 10, i)).when(c.rlike("[a-z]"), letter("a", 26, i))
                                            .when(c.rlike("[A-Z]"), letter("A", 26, i))
                                            .when(c.rlike(r"[\p{L}\p{M}\p{N}]") | bare, letter("a", 26, i)).otherwise(c)), "")

        def name(syllables: list[str], female: str, male: str, family: str) -> Column:
            stem = F.array_join(F.transform(F.sequence(F.lit(1), attempt + 3), lambda i: F.element_at(
                F.array(*map(F.lit, syllables)), F.pmod(byte(i), F.lit(16)) + 1)), "")
            return F.initcap(F.concat(stem, F.when(kind == "female", female).when(kind == "male", male).otherwise(family)))

        def with_check_digit(text: Column) -> Column:
            text = F.concat(F.left(value, F.lit(1)), F.substr(text, F.lit(2)))
            digits = F.transform(F.split(F.regexp_replace(text, r"\D", ""), ""), lambda d: d.cast("int"))
            doubled = F.transform(F.slice(digits, 1, 15), lambda d, i: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
            return bind(text, lambda t: F.concat(F.substr(t, F.lit(1), F.length(t) - 1), F.pmod(
                -F.aggregate(doubled, F.lit(0), lambda a, d: a + d), F.lit(10)).cast("string")))

        growth = F.greatest(attempt - (SAME_LENGTH_ATTEMPTS - 1), F.lit(0))
        longer = F.concat(value, F.repeat(F.when(kind == "number", "0").otherwise("a"), growth))
        latin = ~value.rlike(r"\p{IsCyrillic}")
        host = F.concat(F.split_part(value, F.lit("."), F.lit(1)), F.repeat(F.lit("x"), attempt))
        return (F.when(kind == "ip", F.array_join(F.transform(F.sequence(F.lit(1), growth + 4), lambda i: F.pmod(byte(i), F.lit(254)) + 1), "."))
                .when(kind == "domain", F.concat(same_format(host), F.lit(".example.com")))
                .when(kind == "card", with_check_digit(same_format(value)))
                .when(kind.isin("female", "male", "surname") & latin, name(_LATIN, "lia", "ron", "sen"))
                .when(kind.isin("female", "male", "surname"), name(_CYRILLIC, "лия", "рон", "енко"))
                .otherwise(same_format(longer)))

    return bind(digest, of)


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Map distinct (kind, value) rows to surrogates that differ from each other and from all values of their kind."""
    values = cut_lineage(values)
    taken = values.select("kind", F.col("value").alias("surrogate"))
    waiting, settled = values.withColumn("attempt", F.lit(0)), None
    while True:
        tried = waiting.withColumn("surrogate", _replacement(key))
        first = tried.groupBy("kind", "surrogate").agg(F.min("value").alias("first"))
        free = first.join(taken, ["kind", "surrogate"], "left_anti")
        tried = cut_lineage(tried.join(free, ["kind", "surrogate"], "left").select(
            "kind", "value", "attempt", "surrogate", F.coalesce(F.col("first") == F.col("value"), F.lit(False)).alias("settled")))
        done = tried.where("settled").select("kind", "value", "surrogate")
        settled = done if settled is None else settled.union(done)
        waiting = tried.where("not settled").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if waiting.isEmpty():
            return settled
        taken = taken.union(done.select("kind", "surrogate"))


def _named_persons(replaced: DataFrame) -> DataFrame:
    """Per text, a map from the full names, given names and surnames of its persons to their surrogates.

    A name that several persons bear goes to the first of them, unless the full name stands there.
    """
    persons = (replaced.where(F.exists("s", lambda x: x["kind"].isin("female", "male", "surname")))
               .select("__text", "entity", F.slice("s", 2, 3).alias("s")))
    full = F.struct(F.array_join("s.value", "").alias("value"), F.array_join("s.s", "").alias("s"))
    single = F.transform(F.filter("s", lambda x: x["kind"].isNotNull()), lambda x: F.struct(x["value"].alias("value"), x["s"].alias("s")))
    return (persons.select("__text", "entity", F.posexplode(F.concat(F.array(full), single)).alias("at", "name"))
            .groupBy("__text", "name.value").agg(F.min(F.struct("entity", "at", "name.s")).alias("first"))
            .groupBy("__text").agg(F.map_from_entries(F.collect_list(F.struct("value", "first.s"))).alias("__names")))


def _with_later_mentions(gap: Column, names: Column, mention: Column) -> Column:
    """Text between entities with the names in it replaced; `mention` is the pattern that finds them."""
    found = F.regexp_extract_all(gap, mention, F.lit(0))
    return F.array_join(F.zip_with(F.split(gap, mention), found, lambda a, b: F.concat(a, F.coalesce(F.element_at(names, b), F.lit("")))), "")


def replace_private_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace the entities in `text_col` by surrogates; every row and other column stays.

    Entities: e-mail addresses, phone, card and social security numbers, IPv4 addresses,
    passwords, tokens and keys, and persons named with a title, together with all other places
    where the same text has their given name or surname. Texts without any,
    null and empty texts come back unchanged. Equal texts get equal results, so rows may repeat.
    A surrogate has its value's length unless too few of that length are free.
    """
    text = F.col(text_col)
    found = F.coalesce(text.rlike(ENTITY), F.lit(False))
    private = docs.where(found).withColumn("__text", F.md5(text))
    entities = private.select("__text", text.alias("text")).dropDuplicates(["__text"]).select(
        "__text", F.posexplode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("entity", "match"))
    parts = cut_lineage(entities.select("__text", "entity", F.posexplode(_parts(F.col("match"))).alias("part", "p"))
                        .select("__text", "entity", "part", "p.kind", "p.value"))
    mapping = distinct_surrogates(parts.where("kind is not null").select("kind", "value").distinct(), key)
    replaced = (parts.join(mapping, ["kind", "value"], "left").groupBy("__text", "entity")
                .agg(F.array_sort(F.collect_list(F.struct("part", F.coalesce("surrogate", "value").alias("s"), "kind", "value"))).alias("s")))
    surrogates = (replaced.groupBy("__text").agg(F.array_sort(F.collect_list(F.struct("entity", F.array_join("s.s", "").alias("s")))).alias("__s"))
                  .select("__text", F.col("__s.s").alias("__surrogates")).join(_named_persons(replaced), "__text", "left"))
    # In reverse order a full name comes before the given name that it starts with. Names hold only letters, spaces and hyphens.
    names = F.array_join(F.reverse(F.array_sort(F.map_keys("__names"))), "|")
    mention = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), names, F.lit(r")(?=s?(?![\p{L}\p{N}]))"))
    gaps = F.split(text, ENTITY)
    gaps = F.when(F.col("__names").isNull(), gaps).otherwise(
        bind(mention, lambda m: F.transform(gaps, lambda gap: _with_later_mentions(gap, F.col("__names"), m))))
    rebuilt = F.array_join(F.zip_with(gaps, F.col("__surrogates"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = private.join(surrogates, "__text").withColumn(text_col, rebuilt).select(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.where(~found).union(changed)
