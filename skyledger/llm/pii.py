"""Replaces personal data by surrogates that read like the real thing.

Placeholders teach a model to write placeholders. Surrogates keep the text natural: an entity gets
the same one wherever and however it is mentioned, and different entities get different ones. Only
built-in functions are used, and only the documents that may hold personal data are shuffled.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import entities, names, surrogates
from skyledger.llm.columns import column, interleave
from skyledger.llm.name_tables import COMMON_NAMES, NameTables
from skyledger.operators.joins import lookup, same
from skyledger.operators.ordered import scan_groups
from skyledger.schemas import conform_with_missing_columns
from skyledger.session import materialize, materialize_as_table

_ENTITY_KEY = ("kind", "identity")
_ENTITY_SCHEMA = dict.fromkeys([*_ENTITY_KEY, "gender"], "string") | {
    "renamed": "map<string, string>"
}
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, kind: string>>"


def replace_personal_data(
    docs: DataFrame,
    key: str,
    text_column: str = "text",
    spans_column: str = "surrogates",
    tables: NameTables = COMMON_NAMES,
) -> DataFrame:
    """Rewrite the texts, and list each surrogate's `start`, `end` and `kind` in `spans_column`.

    Finds emails, phone, card, social security and bank account numbers, IP addresses, English
    street addresses, secrets, and the names that the module `names` describes. Once a text has
    introduced a name, each of its words is replaced wherever it stands there, in capitals too.
    Spans count characters of the new text from 0. Whoever has the `key`, or a query plan made with
    it, can test guesses at the originals, so keep both secret.

    Texts without personal data, null and empty ones too, stay as they are and have no spans. Rows
    need no id: repeated rows are all kept, and rewritten alike. An existing `spans_column` is
    replaced; other columns are kept. An empty table gives an empty one. Texts and names of any
    length are read whole, in time that goes by their length.
    """
    has_mention = entities.may_have_mention(column(text_column))
    affected = materialize(
        docs.where(has_mention).select(
            F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")
        )
    )
    text = F.col("row").getField(text_column)
    texts = affected.select("row_id", text.alias("text"))
    people = names.extract_person_names(
        texts, docs.select(column(text_column).alias("text")), tables
    )
    mentions = materialize_as_table(_extract_mentions(texts, people))

    assigned = _assign_names_first(mentions.where("kind IS NOT NULL"), key, tables)
    patches = _build_replacements(lookup(mentions, assigned, same(*_ENTITY_KEY)))
    fields = {
        name: F.col("row").getField(name) for name in docs.drop(spans_column).columns
    }
    fields[text_column] = interleave(
        entities.split_on_candidates(text), F.col("patches.written")
    )
    fields[spans_column] = F.array_compact("patches.span")
    patched = affected.join(patches.hint("merge"), "row_id")
    rewritten = patched.select(*(value.alias(name) for name, value in fields.items()))

    clean = docs.where(~has_mention).drop(spans_column)
    return clean.withColumn(spans_column, F.array().cast(_SPANS_SCHEMA)).union(
        rewritten
    )


def assign_surrogates(
    found: DataFrame, key: str, tables: NameTables = COMMON_NAMES
) -> DataFrame:
    """Give each distinct `kind, identity` a `surrogate` that no other of its kind has.

    All entities draw at once, by their `gender` and the words `renamed` in them where `found` has
    such columns. A draw fails if its value is a real one of the corpus, was handed out before, or
    is also drawn by a smaller identity; those entities draw again. Listed given names are exchanged
    among themselves. So are the real values of a form so crowded that drawing finds no free one,
    which keeps the format and cannot run out.
    """
    traits = (
        F.any_value(name).alias(name)
        for name in _ENTITY_SCHEMA
        if name not in _ENTITY_KEY
    )
    distinct = (
        conform_with_missing_columns(found, _ENTITY_SCHEMA)
        .groupBy(*_ENTITY_KEY)
        .agg(*traits)
    )
    drawer = surrogates.SurrogateGenerator(key, tables)
    waiting = materialize_as_table(
        distinct.withColumn("claim", drawer.exchanged_name())
    )
    reserved = waiting.where("claim IS NULL")
    real = reserved.selectExpr("kind", "identity AS surrogate")
    candidate = F.coalesce("claim", drawer.draw())
    settled = []
    remaining = waiting.count()
    for attempt in count():
        if attempt == surrogates.FORMAT_PRESERVING_ATTEMPTS:
            winners = _permute_real_values(waiting, reserved, drawer)
        else:
            drawn = waiting.withColumn("attempt", F.lit(attempt)).withColumn(
                "surrogate", candidate
            )
            taken = reduce(
                DataFrame.union, (part.select(*real.columns) for part in settled), real
            )
            winners = _resolve_collisions(drawn, taken)
        settled.append(materialize_as_table(winners.select(*_ENTITY_KEY, "surrogate")))
        remaining -= settled[-1].count()
        if not remaining:
            return reduce(DataFrame.union, settled)
        waiting = materialize_as_table(
            waiting.join(settled[-1], list(_ENTITY_KEY), "left_anti")
        )


def _resolve_collisions(drawn: DataFrame, taken: DataFrame) -> DataFrame:
    rivals = drawn.unionByName(taken, allowMissingColumns=True).groupBy(
        "kind", "surrogate"
    )
    is_free = F.expr("every(attempt IS NOT NULL) AS is_free")
    winner = F.expr("min_by(identity, struct(claim IS NULL, identity)) AS identity")
    return rivals.agg(winner, is_free).where("is_free")


def _permute_real_values(
    waiting: DataFrame, reserved: DataFrame, drawer: surrogates.SurrogateGenerator
) -> DataFrame:
    """Each waiting entity's successor in a keyed cycle of all real values of its form."""
    placed = reserved.select(
        *_ENTITY_KEY, drawer.form().alias("form"), drawer.lot().alias("lot")
    )
    placed = materialize_as_table(placed)
    cycles = scan_groups(placed, ["kind", "form"], ["lot"], after={"next": "identity"})
    firsts = placed.groupBy("kind", "form").agg(
        F.min_by("identity", "lot").alias("first")
    )
    own = lookup(
        cycles.join(waiting, list(_ENTITY_KEY), "semi"), firsts, same("kind", "form")
    )
    return own.withColumn("surrogate", F.coalesce("next", "first")).where(
        "surrogate <> identity"
    )


def _assign_names_first(found: DataFrame, key: str, tables: NameTables) -> DataFrame:
    """`assign_surrogates`, such that an email that spells a name spells that name's surrogate."""
    emails = found.where("kind = 'email'").select(*_ENTITY_KEY).distinct()
    mailbox = surrogates.pieces(F.substring_index("identity", "@", 1))
    words = emails.select("identity", F.explode(mailbox).alias("word"))
    is_name = F.col("kind").isin(*entities.NAME_KINDS)
    if words.join(
        found.where(is_name).selectExpr("identity AS word"), "word", "semi"
    ).isEmpty():
        return assign_surrogates(found, key, tables)

    others = assign_surrogates(found.where("kind <> 'email'"), key, tables)
    new_names = others.where(is_name).selectExpr("identity AS word", "surrogate")
    renamed = F.map_from_entries(F.collect_set(F.struct("word", "surrogate"))).alias(
        "renamed"
    )
    spelt = (
        lookup(words, new_names, same("word"), "inner").groupBy("identity").agg(renamed)
    )
    return others.union(
        assign_surrogates(emails.join(spelt, "identity", "left"), key, tables)
    )


def _extract_mentions(texts: DataFrame, people: DataFrame) -> DataFrame:
    """One row per candidate: its place in its text, the length of the gap before, and its entity.

    A capitalised word that is no name in its text has a null `kind`.
    """
    cut = texts.select(
        "row_id",
        entities.extract_candidates(F.col("text")).alias("mention"),
        entities.extract_candidates(F.col("text"), forms_only=True).alias("form"),
        F.transform(
            entities.split_on_candidates(F.col("text")), lambda gap: F.length(gap)
        ).alias("gap"),
    )
    found = F.arrays_zip(
        "mention", "form", "gap", F.array_prepend("mention", "").alias("before")
    )
    mention, kind = F.col("mention"), F.col("kind")
    candidates = (
        cut.select("row_id", F.posexplode_outer(found).alias("place", "found"))
        .select("row_id", "place", "found.*")
        .where(mention.isNotNull())
    )
    is_form = F.col("form") != ""
    capitals = F.when(
        names.can_be_name(mention, F.col("before"), F.col("gap")), F.upper(mention)
    )
    return (
        lookup(candidates, people, {"row_id": F.col("row_id"), "capitals": capitals})
        .withColumn(
            "kind",
            F.coalesce(kind, F.when(is_form, entities.classify_mention(mention))),
        )
        .withColumn(
            "identity",
            F.coalesce("identity", entities.normalize_mention(mention, kind)),
        )
        .drop("before", "form")
    )


def _build_replacements(mentions: DataFrame) -> DataFrame:
    """For each row, what is written in place of its candidates, and where surrogates end up."""
    kind, mention = F.col("kind"), F.col("mention")
    written = F.when(kind.isNull(), mention).otherwise(
        surrogates.format_surrogate(kind, mention, F.col("surrogate"))
    )
    in_order = Window.partitionBy("row_id").orderBy("place")
    span = F.when(
        kind.isNotNull(), F.expr("struct(end - length(written) AS start, end, kind)")
    )
    patch = F.struct("place", "written", span.alias("span"))
    return (
        mentions.select("row_id", "place", "gap", "kind", written.alias("written"))
        .withColumn("end", F.sum(F.col("gap") + F.length("written")).over(in_order))
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(patch)).alias("patches"))
    )
