"""Finding many phrases in crash narratives at once."""

from __future__ import annotations

import sys
from collections import Counter

import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import normalise_spaces
from roadlens.plans.reports import latest_reports
from roadlens.workspace import shared_root

register_pickle_by_value(sys.modules[__name__])

UNIT_PHRASES = (
    "unit_desc_id",
    "veh_body_styl_id",
    "contrib_factr_1_id",
    "contrib_factr_2_id",
    "contrib_factr_p1_id",
)
PHRASE_CHARS = 1_000_000  # what one automaton holds, about 100 MB
NARRATIVE_CHARS = 8_000_000  # what a task searches at once

MATCHES = pa.schema([("crash_id", pa.string()), ("phrase", pa.string()), ("occurrences", pa.int64())])


def _plain(text: str | Column) -> Column:
    return normalise_spaces(F.upper(text))


def recorded_phrases(charges: DataFrame, units: DataFrame, damages: DataFrame) -> DataFrame:
    """Every distinct charge, damaged object, unit type and contributing factor, in upper case with single spaces."""
    values = (
        charges.select(F.col("charge").alias("phrase"))
        .union(damages.select("damaged_property"))
        .union(units.select(F.explode(F.array(*UNIT_PHRASES))))
    )
    # Equal values merge before they are rewritten.
    return values.distinct().select(_plain("phrase").alias("phrase")).filter("phrase NOT IN ('', 'NA', 'NONE', 'UNKNOWN')").distinct()


def occurrences(text: str, automaton) -> Counter[str]:
    """How often each phrase of an Aho-Corasick automaton stands in ``text`` with no letter or digit on either side."""

    def free(at: int) -> bool:
        return not 0 <= at < len(text) or not (text[at].isalpha() or text[at].isdecimal())

    return Counter(p for end, p in automaton.iter(text) if free(end + 1) and free(end - len(p)))


def _search(narratives: pa.Table, phrases: pa.Table) -> pa.Table:
    from ahocorasick import Automaton  # only executors that search need the package

    found, sought = [], phrases.column("phrase").to_pylist() if narratives.num_rows else []
    while sought:
        automaton, chars = Automaton(), 0
        while sought and chars < PHRASE_CHARS:
            phrase = sought.pop()
            automaton.add_word(phrase, phrase)
            chars += len(phrase)
        automaton.make_automaton()
        for crash, text in zip(narratives.column("crash_id").to_pylist(), narratives.column("narrative").to_pylist()):
            found += [(crash, phrase, n) for phrase, n in occurrences(text, automaton).items()]
    columns = zip(*found) if found else ((), (), ())
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, MATCHES)], schema=MATCHES)


WORD, GAP = r"[\p{L}\p{Nd}]+", r"[^\p{L}\p{Nd}]+"


def _word_pairs(text: str) -> Column:
    """Every two words that follow each other, with what stands between them."""
    return F.regexp_extract_all(text, F.lit(rf"(?<![\p{{L}}\p{{Nd}}])(?=({WORD}{GAP}{WORD}))"), F.lit(1))


def _words(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _symbols(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[^\p{L}\p{Nd} ]"), F.lit(0))


def _pieces(*texts: Column) -> Column:
    """One row for each different text, as a hash."""
    return F.explode(F.array_distinct(F.transform(F.concat(*texts), lambda piece: F.xxhash64(piece)))).alias("piece")


def phrases_by_slice(told: DataFrame, phrases: DataFrame) -> DataFrame:
    """The phrases to search each slice of narratives for: those whose rarest piece it has.

    A phrase's pieces are its pairs of words; its word if it has only one, and
    its symbols if it has none.  A narrative with the phrase has them all.
    """
    pieces = _pieces(_word_pairs("narrative"), _words("narrative"), _symbols("narrative"))
    slices = told.select("slice", pieces).distinct().checkpoint()
    pairs, words = _word_pairs("phrase"), _words("phrase")
    own = F.when(F.size(pairs) > 0, pairs).when(F.size(words) > 0, words).otherwise(_symbols("phrase"))
    spread = slices.groupBy("piece").agg(F.count(F.lit(1)).alias("slices"))
    pieces = phrases.select("phrase", _pieces(own)).join(spread, "piece", "left")
    rarest = pieces.groupBy("phrase").agg(
        F.min_by("piece", "slices").alias("piece"), F.count_if(F.col("slices").isNull()).alias("missing")
    )
    return slices.join(rarest.filter("missing = 0"), "piece").select("slice", "phrase")


def narrative_phrase_matches(reports: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per crash and phrase: how often the phrase occurs in the crash's latest narrative.

    Narratives are compared in upper case with single spaces, as ``phrases``
    are.  A phrase occurs where no letter or digit precedes or follows it, also
    inside or across other phrases.

    Each task searches one slice of the narratives, of a fixed size, for the
    phrases that can occur there, a million characters of them at a time.  A
    join on pairs of words finds these, so most phrases that no narrative has
    are never searched for.  Nothing is collected or broadcast.
    """
    shared_root(reports.sparkSession)
    phrases = phrases.select("phrase").distinct()
    chars = reports.agg(F.sum(F.length("narrative"))).first()[0] or 1
    latest = latest_reports(reports.select("crash_id", "report_version", "narrative")).filter("narrative IS NOT NULL")
    part = F.pmod(F.xxhash64("crash_id"), F.lit(-(-chars // NARRATIVE_CHARS))).cast("int")
    told = latest.select("crash_id", _plain("narrative").alias("narrative"), part.alias("slice"))
    pairs = told.groupBy("slice").cogroup(phrases_by_slice(told, phrases).groupBy("slice"))
    return pairs.applyInArrow(_search, "crash_id string, phrase string, occurrences long")


NARRATIVE_PHRASE_MATCHES_SQL = r"""
WITH told AS (
  SELECT crash_id, trim(regexp_replace(upper(narrative), '\s+', ' ', 'g')) AS narrative
  FROM (SELECT DISTINCT crash_id, report_version, narrative FROM crash_reports)
  QUALIFY row_number() OVER (PARTITION BY crash_id ORDER BY report_version DESC) = 1
), recorded AS (
  SELECT charge AS phrase FROM charges UNION SELECT damaged_property FROM damages
  UNION SELECT unit_desc_id FROM units UNION SELECT veh_body_styl_id FROM units
  UNION SELECT contrib_factr_1_id FROM units UNION SELECT contrib_factr_2_id FROM units
  UNION SELECT contrib_factr_p1_id FROM units
), phrases AS (
  SELECT DISTINCT trim(regexp_replace(upper(phrase), '\s+', ' ', 'g')) AS phrase FROM recorded
), found AS (
  SELECT crash_id, phrase, len(list_filter(range(2, length(narrative) - length(phrase) + 3), lambda i:
      substr(' ' || narrative || ' ', i, length(phrase)) = phrase
      AND NOT regexp_matches(substr(' ' || narrative || ' ', i - 1, 1), '[\p{L}\p{Nd}]')
      AND NOT regexp_matches(substr(' ' || narrative || ' ', i + length(phrase), 1), '[\p{L}\p{Nd}]'))) AS occurrences
  FROM told JOIN phrases ON contains(narrative, phrase)
  WHERE phrase NOT IN ('', 'NA', 'NONE', 'UNKNOWN')
)
SELECT crash_id, phrase, occurrences FROM found WHERE occurrences > 0
"""
