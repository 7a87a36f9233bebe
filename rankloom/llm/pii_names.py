"""Detect person names using corpus-wide word statistics.

Short seed lists of given names and surnames are extended with any word that follows a title in the corpus. A word
that is mostly lowercase in the corpus counts as a name only if it follows a title or appears in a seed list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm import pii_lexicon as lexicon
from rankloom.llm.pii_shapes import END, GIVEN_NAMES, START, any_of
from rankloom.llm.tables import MaterializedTable, join_table, discard, store

_WORD_POSITIONS = ("first", "second", "third")
_SURNAMES = [name.lower() for name in lexicon.SURNAMES]

_CAPITALIZED_PATTERN = r"(?:\p{Lu}')?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_ALL_CAPS_PATTERN = r"(?:\p{Lu}')?\p{Lu}{3,30}+(?:-\p{Lu}{2,30}+)?"
_TITLES_PATTERN = rf"(?:{any_of(lexicon.TITLES)}\.? ){{1,3}}"
_NAME_WORD_PATTERN = rf"(?!(?i:{any_of([*lexicon.NAME_STOPWORDS, *lexicon.TITLES])}){END})(?:{_CAPITALIZED_PATTERN}|{_ALL_CAPS_PATTERN}){END}"
# Titles followed by up to three words, or two or three untitled words. Matches may overlap, as a name can start at any word.
_NAME_PATTERN = rf"{_TITLES_PATTERN}{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{0,2}}|{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{1,2}}"
# A mid-sentence phrase is matched a second time, including its leading space.
_PHRASE_PATTERN = rf"(?= ?+\p{{Lu}}\S{{1,64}}+ \p{{Lu}})(?:(?<=[\p{{L}},])(?= )|{START}(?! ))(?=( ?(?:{_NAME_PATTERN})))"


def find_names(texts: DataFrame) -> tuple[MaterializedTable, MaterializedTable]:
    """Detect person names in ``(digest, text)`` rows and return two tables.

    ``(digest, names)`` holds the name words of each text that has any, as a regex alternation.
    ``(kind, value, gender)`` holds the given names whose gender is inferred by a majority vote of their titles.
    """
    phrases = store(_extract_candidate_phrases(texts), "phrases")
    titled_words = (
        phrases.rows.filter("title != ''")
        .select(F.explode(_lowercase_words()).alias("word"))
        .dropna()
    )
    titled_words = store(
        titled_words.distinct().withColumn("known", F.lit(True)),
        "titled-words",
        phrases,
    )
    candidates = _join_word_attributes(phrases.rows, titled_words, "known").filter(
        F.expr("first_known OR second_known")
        | F.lower("first").isin(GIVEN_NAMES)
        | F.lower("second").isin(_SURNAMES)
    )
    candidates = store(candidates.select(phrases.rows.columns), "cued-phrases", phrases)

    common_words = _flag_common_words(texts, candidates)
    trimmed = _join_word_attributes(
        candidates.rows, common_words, "common"
    ).withColumns(
        {
            "second": F.expr("if(second_common, NULL, second)"),
            "third": F.expr("if(second_common OR third_common, NULL, third)"),
        }
    )
    roles = store(
        _infer_name_roles(trimmed.filter("title != ''")), "name-roles", candidates
    )
    is_given = F.col("first_given") | F.lower("first").isin(GIVEN_NAMES)
    # An inferred surname counts only mid-sentence; otherwise the first word may be capitalized just to start the sentence.
    has_surname = F.lower("second").isin(_SURNAMES) | F.expr(
        "second_surname AND mid_sentence"
    )
    precedes_surname = has_surname & ~F.col("first_common")
    is_person = (F.col("title") != "") | (
        F.isnotnull("second") & (is_given | precedes_surname)
    )
    persons = _join_word_attributes(trimmed, roles, "given", "surname").filter(
        is_person
    )
    case_variants = F.array(
        *_WORD_POSITIONS,
        *map(F.upper, _WORD_POSITIONS),
        *map(F.initcap, _WORD_POSITIONS),
    )
    words = persons.select("digest", F.explode(case_variants).alias("word"))
    pattern = F.array_join(F.sort_array(F.collect_set("word"), asc=False), "|")
    names = store(
        words.groupBy("digest").agg(pattern.alias("names")), "names", candidates
    )
    genders = roles.rows.filter("gender IS NOT NULL").selectExpr(
        "'name' AS kind", "word AS value", "gender"
    )
    genders = store(genders, "genders", roles)
    discard(phrases, titled_words, candidates, common_words, roles)
    return names, genders


def _extract_candidate_phrases(texts: DataFrame) -> DataFrame:
    """Return ``(digest, mid_sentence, title, first, second, third)`` per phrase, keeping only its first title."""
    matches = F.array_distinct(F.regexp_extract_all("text", F.lit(_PHRASE_PATTERN), 1))
    phrases = texts.select("digest", F.explode_outer(matches).alias("phrase")).dropna()
    phrases = phrases.selectExpr(
        "digest", "startswith(phrase, ' ') AS mid_sentence", "ltrim(phrase) AS phrase"
    )
    title = F.when(
        F.col("phrase").rlike(f"^{_TITLES_PATTERN}"),
        F.regexp_extract("phrase", r"\p{L}+", 0),
    ).otherwise("")
    words = F.split(F.regexp_replace("phrase", f"^{_TITLES_PATTERN}", ""), " ")
    word_cols = (
        F.get(words, i).alias(position) for i, position in enumerate(_WORD_POSITIONS)
    )
    return phrases.select("digest", "mid_sentence", title.alias("title"), *word_cols)


def _lowercase_words() -> Column:
    return F.array(*map(F.lower, _WORD_POSITIONS))


def _join_word_attributes(
    phrases: DataFrame, words: MaterializedTable, *attributes: str
) -> DataFrame:
    """Add ``<position>_<attribute>`` columns from a lookup table of lowercase words; unmatched words get false."""
    for position in _WORD_POSITIONS:
        aliases = {f"{position}_{attribute}": attribute for attribute in attributes}
        phrases = join_table(
            phrases.withColumn("word", F.lower(position)),
            words,
            "word",
            "left",
            word="word",
            **aliases,
        )
        phrases = phrases.drop("word").fillna(False, list(aliases))
    return phrases


def _flag_common_words(
    texts: DataFrame, phrases: MaterializedTable
) -> MaterializedTable:
    """Return ``(word, common)``, flagging phrase words that are lowercase in at least half of their corpus occurrences."""
    vocabulary = store(
        phrases.rows.select(F.explode(_lowercase_words()).alias("word"))
        .dropna()
        .distinct(),
        "name-words",
        phrases,
    )
    # Count only standalone words, since names also appear in lowercase in addresses and paths.
    standalone_words = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)\p{L}++(?=[.,;:!?]?(?!\S))"), 0
    )
    spellings = texts.filter(F.lit(vocabulary.n_rows > 0)).select(
        F.explode_outer(standalone_words).alias("spelling")
    )
    occurrences = join_table(
        spellings.withColumn("word", F.lower("spelling")), vocabulary, "word", "semi"
    )
    common_words = store(
        occurrences.groupBy("word").agg(
            F.expr("avg(int(spelling = word)) >= 0.5 AS common")
        ),
        "common",
        vocabulary,
    )
    discard(vocabulary)
    return common_words


def _infer_name_roles(titled_phrases: DataFrame) -> DataFrame:
    """Return ``(word, given, surname, gender)``. The last word is a surname; the first of several is a given name."""
    gender_signs = {"female": 1, "male": -1, None: 0}
    title_votes = F.create_map(
        *(
            F.lit(x)
            for title, gender in lexicon.TITLES.items()
            for x in (title, gender_signs[gender])
        )
    )
    unpivot_expr = "stack(2, nvl2(second, first, NULL), true, coalesce(third, second, first), false) AS (word, is_given)"
    words = titled_phrases.select(
        F.expr(unpivot_expr), title_votes[F.col("title")].alias("vote")
    ).dropna()
    return words.groupBy(F.lower("word").alias("word")).agg(
        F.expr("bool_or(is_given) AS given"),
        F.expr("bool_or(NOT is_given) AS surname"),
        F.expr(
            "CASE sign(sum(int(is_given) * vote)) WHEN 1 THEN 'female' WHEN -1 THEN 'male' END AS gender"
        ),
    )
