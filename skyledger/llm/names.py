"""Rule-based person name detection that needs no trained model or exhaustive name list.

Candidates are sequences of capitalised words, optionally separated by initials and particles. A
name starts after a title or at a known given name. Otherwise corpus frequencies are used: a name
starts at a word that rarely appears in lower case. A sequence that spans a whole line is treated
as a heading, unless it contains only such words and has no full stop. Sequences that refer to a
place or an institution are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.name_tables import NameTables
from skyledger.operators.joins import broadcast_if_small, lookup, same
from skyledger.session import create_local_df, materialize_as_table

# Honorifics that precede a name, keyed by the gender they imply.
TITLES = {
    "male": "Mr Herr Monsieur Señor Sr".split(),
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra".split(),
    None: "Dr Prof".split(),
}
# Lowercase particles that can appear inside a name.
PARTICLES = "bin da de del della der di du la van von".split()
# Words that are capitalised because they start a sentence or a salutation.
SENTENCE_STARTERS = (
    "after all also an and as at before but by dear for from he hello her here hi his if in it "
    "later my no not now of on our please she so thanks that the their then there these they this "
    "to today we what when while with yesterday you your "
    "das der die ein eine el la las le les los un una une"
).split()
# Words that mark a sequence as a place, an institution, a work or a date.
NON_PERSON_WORDS = (
    "academy act agency airport association avenue bank boulevard bridge center centre church city "
    "college committee commons company corp corporation council county department drive east "
    "foundation hospital hotel inc institute island lane library licence license ltd ministry "
    "museum new north policy prize republic river road saint san school society south square "
    "station street terrace union united university valley west "
    "monday tuesday wednesday thursday friday saturday sunday"
).split()
# A word is common if it appears in lower case at least once per this many uses in a sequence.
_CAPITALISED_TO_LOWERCASE_RATIO = 10

_ALL_TITLES = [title for titles in TITLES.values() for title in titles]
_TITLE = rf"(?:{'|'.join(_ALL_TITLES)})\.? "
_WORD_END = r"(?![\p{LC}\p{Nd}])"
_CAPITALISED = (
    rf"(?:[DO]['’])?\p{{Lu}}[\p{{Ll}}\p{{M}}]++(?:\p{{Lu}}\p{{Ll}}++)?{_WORD_END}"
)
_CASED = rf"(?:{_CAPITALISED}|(?:[DO]['’])?\p{{Lu}}[\p{{Lu}}\p{{M}}]++{_WORD_END})"
# Chinese has no spaces, so within a longer span a name is assumed to have two characters.
_HAN = r"(?<!\p{IsHan})(?:\p{IsHan}{2,4}+(?!\p{IsHan})|\p{IsHan}{2})"
_INITIALS_OR_PARTICLES = rf"(?:(?:\p{{Lu}}\.|{'|'.join(PARTICLES)}) ){{0,3}}"
_NAME_SEPARATOR = rf"(?:-| {_INITIALS_OR_PARTICLES})(?!{_TITLE})"

NAME_WORD = f"(?:{_CASED}|{_HAN})"
NAME_SEQUENCE = (
    rf"(?=\p{{Lu}})(?:(?:{_TITLE}){{1,3}}+{_INITIALS_OR_PARTICLES}{NAME_WORD}(?:{_NAME_SEPARATOR}{_CASED})*+"
    rf"|{_CAPITALISED}(?:{_NAME_SEPARATOR}{_CAPITALISED})++)"
)


def extract_person_names(
    texts: DataFrame, corpus: DataFrame, tables: NameTables
) -> DataFrame:
    """Extract the words of the person names in the `text` of each `row_id`.

    Returns the uppercased word in `capitals`, with its corpus-wide `kind`, `identity` and `gender`.
    The `text` of the whole `corpus` is used to identify common words.
    """
    genders = {
        name.lower(): gender
        for (_, gender), names in tables.given.items()
        for name in names
    }
    known_names = create_local_df(
        texts.sparkSession, list(genders.items()), "word string, listed string"
    )
    words = materialize_as_table(
        lookup(_explode_name_sequences(texts), known_names, same("word"))
    )
    is_candidate = ~(F.col("is_thing") | F.col("word").isin(SENTENCE_STARTERS))
    ambiguous = words.where(
        is_candidate & (F.col("title") == "") & F.col("listed").isNull()
    )
    flagged = lookup(words, _find_common_words(ambiguous, corpus), same("word"))
    name_words = materialize_as_table(
        _select_person_name_words(flagged, is_candidate & F.col("is_ordinary").isNull())
    )

    suffix_gender = F.when(
        F.col("word").rlike("(?:[aаяαάη]|ie|ine|ette|elle)$"), "female"
    )
    known_gender = F.coalesce(F.max("listed"), F.mode("gender", deterministic=True))
    attributes = name_words.groupBy("word").agg(
        F.mode("kind", deterministic=True).alias("kind"),
        F.coalesce(known_gender, suffix_gender.otherwise("male")).alias("gender"),
    )
    names_per_row = name_words.groupBy("row_id", "capitals").agg(
        F.min("word").alias("identity")
    )
    return lookup(names_per_row, attributes, {"word": F.col("identity")})


def can_be_name(word: Column, previous_word: Column, gap: Column) -> Column:
    """Return whether `word` can be a name in this context.

    A sentence starter such as `An` must directly follow another candidate or a title.
    """
    return (
        ~F.lower(word).isin(SENTENCE_STARTERS)
        | (gap == 1)
        | (gap == 2) & previous_word.isin(_ALL_TITLES)
    )


def _explode_name_sequences(texts: DataFrame) -> DataFrame:
    pattern = F.lit(
        rf"(?m)^{NAME_SEQUENCE}[.:]?$|(?<![\p{{LC}}\p{{Nd}}])({NAME_SEQUENCE})"
    )
    matches = F.arrays_zip(
        F.regexp_extract_all("text", pattern, 0).alias("said"),
        F.regexp_extract_all("text", pattern, 1).alias("in_prose"),
    )
    title = F.regexp_extract("found.said", f"^(?:{_TITLE})*+", 0)
    after_title = F.substr("found.said", F.length(title) + 1)
    sequences = texts.select(
        "row_id", F.posexplode_outer(matches).alias("run", "found")
    ).select(
        "row_id",
        "run",
        title.alias("title"),
        (F.col("found.in_prose") == "").alias("fills_line"),
        F.col("found.said").endswith(".").alias("has_stop"),
        after_title.contains(" ").alias("is_spaced"),
        F.regexp_extract_all(after_title, F.lit(NAME_WORD), 0).alias("words"),
    )
    word = F.lower("spelt")
    return (
        sequences.select("*", F.posexplode("words").alias("place", "spelt"))
        .withColumns({"word": word, "capitals": F.upper("spelt")})
        .withColumn("is_thing", word.rlike(f"^(?:{'|'.join(NON_PERSON_WORDS)})s?$"))
        .drop("words", "spelt")
    )


def _find_common_words(words: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return the words that are also common in lower case. Empty `words` skips the corpus scan."""
    capitalised_counts = broadcast_if_small(
        words.groupBy("word").agg(F.count("*").alias("in_runs"))
    )
    tokens = corpus.select(F.explode_outer(F.split("text", " ")).alias("word"))
    if capitalised_counts.isEmpty():
        tokens = tokens.limit(0)
    lowercase_counts = (
        lookup(tokens, capitalised_counts, same("word"), "inner")
        .groupBy("word", "in_runs")
        .count()
    )
    common = lowercase_counts.where(
        f"count * {_CAPITALISED_TO_LOWERCASE_RATIO} >= in_runs"
    )
    return common.selectExpr("word", "true AS is_ordinary")


def _select_person_name_words(words: DataFrame, is_proper_noun: Column) -> DataFrame:
    """Return each sequence's words from the start of a person's name, with `kind` and `gender`."""
    window = Window.partitionBy("row_id", "run")
    position = F.col("place")
    title = F.col("title")
    is_known_name = F.col("listed").isNotNull()
    # "Dr." and "Sr." also abbreviate Drive and Senior, in which case they may end a sentence.
    is_next_sentence = title.rlike(r"^[DS]r\. $") & F.col("word").isin(
        SENTENCE_STARTERS
    )
    can_start_name = F.when(title == "", is_known_name | is_proper_noun).otherwise(
        (position == 0) & ~is_next_sentence
    )
    name_start = F.min(F.when(can_start_name, position)).over(window)
    candidates = words.withColumn("first", name_start).where("place >= first")

    is_first = position == F.col("first")
    word_count = F.count("*").over(window)
    is_multiword = F.col("is_spaced") & (
        F.min("word").over(window) != F.max("word").over(window)
    )
    starts_with_known_name = F.bool_or(is_first & is_known_name).over(window)
    is_non_person = F.bool_or("is_thing").over(window) & ~(
        starts_with_known_name & (word_count == 2)
    )
    is_signature = F.bool_and(is_proper_noun).over(window) & ~F.col("has_stop")
    is_heading = F.col("fills_line") & (F.col("first") == 0) & ~is_signature
    is_person = (title != "") | is_multiword & ~is_non_person & (
        starts_with_known_name | ~is_heading
    )
    is_given_name = is_known_name | is_first & is_multiword
    title_genders = (
        F.when(title.rlike(rf"(?:{'|'.join(TITLES[gender])})\.? "), gender)
        for gender in ("female", "male")
    )
    return candidates.select(
        "row_id",
        "capitals",
        "word",
        "listed",
        F.when(is_given_name, "given_name").otherwise("surname").alias("kind"),
        F.coalesce(*title_genders).alias("gender"),
        is_person.alias("is_person"),
    ).where("is_person")
