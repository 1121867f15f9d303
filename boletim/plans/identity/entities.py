"""Entity resolution for school codes, based on attribute similarity.

Declared former codes are deliberately ignored. This lets the matching detect undeclared code
changes, and keeps the declared ones as ground truth for evaluating match quality.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.census import FLAGS, SCHOOL, SCHOOL_YEAR
from boletim.functions.text import snake_case
from boletim.operators.graph import find_roots
from boletim.operators.joins import salted_join, union_all
from boletim.operators.similarity import find_similar_texts
from boletim.plans import job
from boletim.schools import (
    answer,
    school_quantity,
    enrolments,
    aggregate_school_years,
    year_number,
)
from boletim.session import materialize
from boletim.sources.tables import read_tables

WEIGHTS = {
    "name": 0.4,
    "enrolment": 0.2,
    "rooms": 0.15,
    "facilities": 0.15,
    "category": 0.1,
}

_BLOCKING_KEYS = ["municipality", "last_year"]
_ACCENTED = [
    chr(code) for code in range(0xC0, 0x100) if unicodedata.decomposition(chr(code))
]


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a new code to a retired predecessor.

    The names must be within `max_name_edits`, with a gap of at most `max_years_absent` between the
    codes. The weighted similarity must reach `min_score` over all attributes, and `min_support`
    over those other than name and enrolment. Blocks with more than `crowd` candidates are pruned
    in groups by their score upper bound, which saves work without changing the result.
    """

    max_name_edits: int = 3
    max_years_absent: int = 1
    min_score: float = 0.6
    min_support: float = 0.4
    crowd: int = 32


@job
def school_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each school's codes across years by name, location, facilities and size."""
    return resolve_schools(**read_tables(spark, data_dir, "escola", "matricula"))


def resolve_schools(
    escola: DataFrame, matricula: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per code with its resolved school entity.

    `entity_id` is the school's first code, `entity_name` its latest name and `entity_codes` its
    number of codes. `previous_code` and `match_score` (0 to 1) describe the match behind each link.
    """
    codes = materialize(_summarize_codes(escola, matricula))
    name_matches = _match_by_name(codes, rules)
    matches = materialize(_fill_year_gaps(name_matches, codes, rules))
    roots = find_roots(matches[SCHOOL, "previous_code"].toDF("node", "parent"))
    # Matches are one-to-one and go forward in time, so a school has at most one code per year.
    entity_window = Window.partitionBy("entity_id")
    last_year_if_named = F.when(F.isnotnull("name"), F.col("last_year"))
    return (
        codes.join(matches, SCHOOL, "left")
        .join(roots.withColumnRenamed("node", SCHOOL), SCHOOL, "left")
        .withColumn("entity_id", F.coalesce("root", SCHOOL))
        .select(
            SCHOOL,
            "entity_id",
            F.max_by("name", last_year_if_named)
            .over(entity_window)
            .alias("entity_name"),
            F.count("*").over(entity_window).alias("entity_codes"),
            "first_year",
            "last_year",
            "previous_code",
            "match_score",
        )
    )


def normalize_name(name: Column) -> Column:
    """Convert a name to snake case without accents or punctuation, or to null if that is empty."""
    base_letters = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED
    )
    without_marks = F.regexp_replace(name, r"\p{M}", "")
    return F.nullif(
        snake_case(F.translate(without_marks, "".join(_ACCENTED), base_letters)),
        F.lit(""),
    )


def _summarize_codes(escola: DataFrame, matricula: DataFrame) -> DataFrame:
    """Return each code's year range and the first and last non-null value of each attribute."""
    yearly = aggregate_school_years(
        escola,
        name=F.nullif(F.trim(F.max("no_entidade")), F.lit("")),
        municipality="co_municipio",
        category=F.array(F.max("tp_dependencia"), F.max("tp_localizacao")),
        facilities=F.array(*map(answer, FLAGS)),
        log_rooms=F.ln(F.max(school_quantity("qt_salas"))),
    ).join(enrolments(matricula), SCHOOL_YEAR, "left")
    yearly = yearly.withColumn("log_size", F.ln("enrolment"))
    attrs = ("name", "municipality", "category", "facilities", "log_rooms", "log_size")
    known_years = {attr: F.when(F.isnotnull(attr), year_number()) for attr in attrs}
    return (
        yearly.groupBy(SCHOOL)
        .agg(
            F.min(year_number()).alias("first_year"),
            F.max(year_number()).alias("last_year"),
            F.struct(
                *(F.min_by(a, year).alias(a) for a, year in known_years.items())
            ).alias("first"),
            F.struct(
                *(F.max_by(a, year).alias(a) for a, year in known_years.items())
            ).alias("last"),
        )
        .withColumn("name", F.col("last.name"))
    )


def _match_by_name(codes: DataFrame, rules: MatchRules) -> DataFrame:
    """Match new codes to retired codes with a similar name in the same municipality.

    Compares both full names, or one full name against the other with its suffix removed.
    """
    gap_lengths = F.sequence(F.lit(0), F.lit(rules.max_years_absent))
    new_codes = (
        _explode_name_variants(codes.drop("last", "last_year"), "first")
        .withColumn("absence", F.explode(gap_lengths))
        .withColumn("last_year", F.expr("first_year - 1 - absence"))
    )
    old_codes = _explode_name_variants(
        codes.selectExpr(f"{SCHOOL} AS previous_code", "last", "last_year"), "last"
    )
    name_pairs = materialize(
        find_similar_texts(
            new_codes, old_codes, _BLOCKING_KEYS, "text", rules.max_name_edits
        )
    )

    old_codes = old_codes.withColumnsRenamed(
        {"text": "right_text", "is_cut": "was_cut"}
    )
    predecessors = salted_join(
        old_codes, name_pairs, [*_BLOCKING_KEYS, "right_text"], "left_semi"
    )
    successors = (
        salted_join(
            new_codes.withColumnRenamed("text", "left_text"),
            name_pairs,
            [*_BLOCKING_KEYS, "left_text"],
        )
        .withColumn("was_cut", F.explode(F.lit([False, True])))
        .filter("NOT (is_cut AND was_cut)")
        .withColumn("name_edits", F.expr("edit_distance + int(is_cut OR was_cut)"))
    )
    return _match_one_to_one(
        successors, predecessors, [*_BLOCKING_KEYS, "right_text", "was_cut"], rules
    )


def _fill_year_gaps(
    matches: DataFrame, codes: DataFrame, rules: MatchRules
) -> DataFrame:
    """Fill a match's year gap with a similar unmatched code spanning it exactly, ignoring names."""
    gap_starts = codes.selectExpr(
        f"{SCHOOL} AS before_gap", "last_year + 1 AS gap_from"
    )
    gaps = (
        matches.filter("NOT is_direct")
        .selectExpr(SCHOOL, "previous_code AS before_gap")
        .join(codes, SCHOOL)
        .join(gap_starts, "before_gap")
        .selectExpr("*", "first.municipality", "first_year - 1 AS gap_to")
        .drop("last")
    )
    matched = matches.select(F.explode(F.array(SCHOOL, "previous_code")).alias(SCHOOL))
    unmatched = codes.join(matched, SCHOOL, "left_anti").selectExpr(
        f"{SCHOOL} AS previous_code",
        "last",
        "last.municipality",
        "first_year AS gap_from",
        "last_year AS gap_to",
    )
    successors = gaps.selectExpr("*", "int(NULL) AS name_edits", "0 AS absence")
    later_links = _match_one_to_one(
        successors, unmatched, ["municipality", "gap_from", "gap_to"], rules
    )
    earlier_links = later_links.withColumnRenamed("previous_code", "between").join(
        matches[SCHOOL, "previous_code"], SCHOOL
    )
    unchanged = matches.join(later_links, SCHOOL, "left_anti")
    return union_all(
        [
            unchanged,
            later_links,
            earlier_links.drop(SCHOOL).withColumnRenamed("between", SCHOOL),
        ]
    )


def _find_best_predecessors(
    successors: DataFrame, predecessors: DataFrame, keys: list[str], rules: MatchRules
) -> DataFrame:
    """Find each code's best predecessor with the same `keys`, without cross joining large blocks.

    The best of a code's nearest candidates gives a lower bound on its rank. All candidates are then
    grouped into profiles, and the code is compared with every member of each profile whose upper
    bound reaches that lower bound, regardless of the profile's size.
    """

    def select_best_matches(pairs: DataFrame) -> DataFrame:
        return _select_best_pairs(_score_pairs(pairs, rules), SCHOOL, "previous_code")

    if (
        predecessors.groupBy(keys)
        .count()
        .filter(F.col("count") > rules.crowd)
        .isEmpty()
    ):
        return select_best_matches(salted_join(successors, predecessors, keys))
    rank = F.struct("is_direct", "match_score")
    lower_bounds = select_best_matches(
        _join_nearest_candidates(successors, predecessors, keys, rules)
    ).select(SCHOOL, rank.alias("bar"))
    with_bounds = materialize(successors.join(lower_bounds, SCHOOL, "left"))
    members = predecessors.withColumn("profile", _profile_key())
    candidate_profiles = (
        _score_pairs(_with_profile_upper_bounds(with_bounds, members, keys), rules)
        .filter(F.isnull("bar") | (rank >= F.col("bar")))
        .select(*successors.columns, "profile")
    )
    return select_best_matches(
        salted_join(materialize(candidate_profiles), members, [*keys, "profile"])
    )


def _join_nearest_candidates(
    successors: DataFrame, predecessors: DataFrame, keys: list[str], rules: MatchRules
) -> DataFrame:
    """Join codes to predecessors on `keys`, limiting oversized blocks to the most similar ones.

    Both sides are split into progressively finer sub-blocks. A code is paired with every
    predecessor in each of its sub-blocks that has at most `rules.crowd` candidates.
    """
    block_keys = [*keys, "niche"]
    successors = successors.withColumn("niche", _explode_blocking_keys("first"))
    predecessors = predecessors.withColumn("niche", _explode_blocking_keys("last"))
    small_blocks = (
        predecessors.groupBy(block_keys).count().filter(F.col("count") <= rules.crowd)
    )
    return salted_join(
        successors, predecessors.join(small_blocks, block_keys, "left_semi"), block_keys
    )


def _profile_key() -> Column:
    """Build a grouping key from category, facilities, size band and whether room count is null."""
    last = F.col("last")
    key_parts = [
        last.category,
        last.facilities,
        _size_band(last),
        F.isnull(last.log_rooms),
    ]
    return F.to_json(F.struct(*key_parts))


def _with_profile_upper_bounds(
    successors: DataFrame, members: DataFrame, keys: list[str]
) -> DataFrame:
    """Return a row per code and profile, with `last` values that score no lower than any member."""
    measures = ("log_rooms", "log_size")
    profiles = members.groupBy(*keys, "profile").agg(
        *(F.first(f"last.{attr}").alias(attr) for attr in ("category", "facilities")),
        *(F.min(f"last.{attr}").alias(f"min_{attr}") for attr in measures),
        *(F.max(f"last.{attr}").alias(f"max_{attr}") for attr in measures),
    )

    def clamp_to_range(attr: str) -> Column:
        clamped = F.least(F.greatest(f"first.{attr}", f"min_{attr}"), f"max_{attr}")
        return F.when(F.isnotnull(f"min_{attr}"), clamped).alias(attr)

    best_case = F.struct("category", "facilities", *map(clamp_to_range, measures))
    return salted_join(successors, profiles, keys).withColumn("last", best_case)


def _explode_name_variants(codes: DataFrame, struct_name: str) -> DataFrame:
    """Emit each normalized name as `text`, plus an `is_cut` variant without a short ` - suffix`."""
    name = F.col(struct_name)["name"]
    prefix = F.regexp_extract(name, "(?s)(.*) - ", 1)
    variants = F.array(name, F.when(2 * F.length(prefix) > F.length(name), prefix))
    return (
        codes.select(
            "*",
            f"{struct_name}.municipality",
            F.posexplode(variants).alias("is_cut", "text"),
        )
        .withColumns(
            {"is_cut": F.col("is_cut") == 1, "text": normalize_name(F.col("text"))}
        )
        .dropna(subset="text")
    )


def _explode_blocking_keys(struct_name: str) -> Column:
    """Emit one blocking key per level, starting with no attributes and adding one at each level."""
    attrs = F.col(struct_name)
    key_parts = [
        attrs.category,
        attrs.facilities,
        _size_band(attrs),
        attrs.log_rooms,
        attrs.log_size,
    ]
    strings = [part.cast("string") for part in key_parts]
    depths = range(len(key_parts) + 1)
    return F.explode(
        F.array(*(F.xxhash64(F.lit(depth), *strings[:depth]) for depth in depths))
    )


def _size_band(attrs: Column) -> Column:
    return F.round(2 * attrs.log_size)


def _match_one_to_one(
    successors: DataFrame, predecessors: DataFrame, keys: list[str], rules: MatchRules
) -> DataFrame:
    """Greedily match successors to predecessors one-to-one.

    In each round, every successor proposes to its best remaining predecessor, which accepts its
    best proposal. Rejected successors retry in the next round.
    """
    successors, rounds = materialize(successors), []
    while not (rounds and successors.isEmpty()):
        predecessors = materialize(
            predecessors.join(successors[keys].distinct(), keys, "left_semi")
        )
        proposals = materialize(
            _find_best_predecessors(successors, predecessors, keys, rules)
        )
        rounds.append(
            materialize(_select_best_pairs(proposals, "previous_code", SCHOOL))
        )
        rejected = proposals.join(rounds[-1], SCHOOL, "left_anti")
        successors = materialize(successors.join(rejected, SCHOOL, "left_semi"))
        predecessors = predecessors.join(rounds[-1], "previous_code", "left_anti")
    return union_all(rounds)


def _select_best_pairs(pairs: DataFrame, group_col: str, match_col: str) -> DataFrame:
    """Select the highest-ranked pair for each code in `group_col`.

    A match with no year gap outranks any match with one, which would skip the intermediate code.
    """
    best = F.max(F.struct("is_direct", "match_score", match_col)).alias("best")
    return pairs.groupBy(group_col).agg(best).select(group_col, "best.*")


def _score_pairs(pairs: DataFrame, rules: MatchRules) -> DataFrame:
    """Score candidate pairs and keep those that meet the thresholds.

    Compares a code's first attribute values with its predecessor's last. Nulls score 0.5.
    """

    def array_similarity(attr: str) -> Column:
        scores = f"zip_with(first.{attr}, last.{attr}, (a, b) -> coalesce(double(a = b), 0.5D))"
        return F.expr(f"aggregate({scores}, 0D, (a, b) -> a + b) / size(first.{attr})")

    def numeric_similarity(attr: str) -> Column:
        return F.expr(f"coalesce(exp(-2 * abs(first.{attr} - last.{attr})), 0.5D)")

    def weighted_mean(*attrs: str) -> Column:
        return sum(WEIGHTS[a] * similarities[a] for a in attrs) / sum(
            map(WEIGHTS.get, attrs)
        )

    similarities = {
        "name": F.coalesce(
            1 - F.col("name_edits") / (rules.max_name_edits + 2), F.lit(0.5)
        ),
        "enrolment": numeric_similarity("log_size"),
        "rooms": numeric_similarity("log_rooms"),
        "facilities": array_similarity("facilities"),
        "category": array_similarity("category"),
    }
    score = F.round(weighted_mean(*WEIGHTS), 4)
    is_supported = weighted_mean("rooms", "facilities", "category") >= rules.min_support
    return pairs.filter((score >= rules.min_score) & is_supported).withColumns(
        {"is_direct": F.col("absence") == 0, "match_score": score}
    )
