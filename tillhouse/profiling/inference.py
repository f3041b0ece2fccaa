"""Infer a normalized data model from the feed's values.

Spark profiles the full feed in two steps. First, every field with repeated values is scored against all fields to
find the keys and their dependents. Then each entity's attributes are scored against each other over its deduplicated
members, so that frequent members, such as best-selling products, do not bias the inferred hierarchies.

Inference uses the resulting exact counts, a few per field pair. Field names are used only to name entities and
lookup tables, and to distinguish ids from measures.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations, product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, zeroifnull

from tillhouse.feed import FIELDS
from tillhouse.functions.parsing import cleaned
from tillhouse.operators.concurrency import side_by_side
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.majorities import compute_majority_counts
from tillhouse.profiling.cells import get_field_name, trim_fields, value_counts
from tillhouse.profiling.columns import count_type_matches, compute_value_overlap
from tillhouse.sources.inputs import read_staging
from tillhouse.sources.workspace import checkpoint

FACT = "fact"

# Dependency scores range from 0 (no better than chance) to 1 (an exact functional dependency).
WEAK_DEPENDENCY_THRESHOLD = 0.5
STRONG_DEPENDENCY_THRESHOLD = 0.8
# Keys whose scores for a field are within this tolerance of each other are considered tied.
TIE_TOLERANCE = 0.03
# Only repeated values are evidence of a dependency, and at least this many repeats are required.
MIN_REPEATS = 10
# Minimum average number of members per distinct value for a field to be a hierarchy level.
MEMBERS_PER_LEVEL = 2
# Minimum number of entity members per distinct value for a text attribute to get a lookup table.
MEMBERS_PER_LABEL = 5
# Two such attributes share a lookup table if at least this fraction of each one's values appears in the other.
VALUE_OVERLAP_THRESHOLD = 0.3

_SCHEMA = (
    "column_name string, entity string, role string, suggested_type string, distinct_values bigint, "
    "depends_on string, strength double, lookup string, rolls_up_to string"
)

type Profile = Mapping[str, Row]
type Scores = Mapping[tuple[str, str], float]


def entity_model_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a snowflake schema: one row per field with its entity and role, plus one for the fact table's grain.

    An entity has a `key` and `attribute`s, which depend on the key with the given `strength`. A `changing_attribute`
    depends on it only weakly and needs history tracking, or belongs in the fact table. `lookup` names the field's
    lookup table, and `rolls_up_to` is its parent level in a hierarchy. Fields not assigned to an entity stay in the
    fact table with the role `calendar`, `measure`, `degenerate` (an id or text) or `unused`.

    The `grain` is the combination of keys and dates if it is unique, and otherwise the staged row. Its strength is
    the ratio of distinct combinations to rows.
    """
    staged_df = read_staging(spark, data_dir)
    trimmed_df = trim_fields(staged_df, "row_id")
    counts_df = checkpoint(value_counts(staged_df))
    with side_by_side(spark) as submit:
        overlaps_future = submit(
            compute_value_overlap(counts_df)
            .filter(col("containment") >= VALUE_OVERLAP_THRESHOLD)
            .collect
        )
        profile = _build_profile(counts_df)
        scores = _score_dependencies(
            trimmed_df, product(_find_candidate_determinants(profile), FIELDS), profile
        )

    keys = _infer_entity_keys(scores, profile)
    key_by_field = {
        field: _find_best_determinant(field, keys, scores, profile) for field in FIELDS
    }
    parents = _infer_parent_levels(
        permutations(keys, 2), scores, profile
    ) | _infer_attribute_hierarchies(trimmed_df, key_by_field, profile)
    lookups = _infer_lookups(
        key_by_field,
        parents,
        profile,
        {(row.column_name, row.other_column) for row in overlaps_future.result()},
    )
    entity_names = _infer_entity_names(key_by_field)
    roles = {
        field: _infer_role(field, key, scores, profile)
        for field, key in key_by_field.items()
    }
    model_rows = [
        (
            field,
            entity_names.get(key, FACT),
            roles[field],
            profile[field].suggested_type,
            profile[field].distinct_values,
            None if key == field else key,
            None if key in (None, field) else scores[key, field],
            lookups.get(field),
            parents.get(field),
        )
        for field, key in key_by_field.items()
    ]
    grain_fields = [
        field
        for field in FIELDS
        if roles[field] in ("key", "calendar") and field not in parents.values()
    ]
    return literal_frame(
        spark, _SCHEMA, [*model_rows, _infer_grain(staged_df, grain_fields)]
    )


def _build_profile(counts_df: DataFrame) -> Profile:
    """Collect each field's type, distinct count and baseline accuracy (the share of its most frequent value)."""
    distribution_df = counts_df.groupBy(
        get_field_name("field").alias("column_name")
    ).agg(
        expr("count(*) AS distinct_values"),
        expr("max(rows) / sum(rows) AS top_share"),
    )
    profile_df = (
        count_type_matches(counts_df)
        .join(distribution_df, "column_name", "left")
        .fillna(0)
    )
    return {row.column_name: row for row in profile_df.collect()}


def _find_candidate_determinants(profile: Profile) -> list[str]:
    """Return the fields with enough repeated values to be determinants.

    A pair has no more repeats than its determinant, so all other fields would score 0.
    """
    return [
        field
        for field in FIELDS
        if profile[field].filled_rows - profile[field].distinct_values >= MIN_REPEATS
    ]


def _score_dependencies(
    df: DataFrame, pairs: Iterable[tuple[str, str]], profile: Profile
) -> Scores:
    """Score each pair with Goodman and Kruskal's lambda, the proportional reduction in prediction error.

    One row per determinant value is always predicted correctly, so it is excluded. Otherwise a nearly unique field
    would appear to determine all others. Pairs that are not evaluated score 0, as does a field paired with itself.
    """
    dependents = defaultdict(list)
    scores = defaultdict(float)
    for determinant, dependent in sorted(
        pairs, key=lambda pair: -profile[pair[0]].distinct_values
    ):
        dependents[determinant].append(dependent)
    for row in (
        compute_majority_counts(df, dependents, "row_id").collect()
        if dependents
        else ()
    ):
        dependent = dependents[row.family][row.place]
        repeats = row.filled - row.groups
        baseline_accuracy = profile[dependent].top_share
        if dependent != row.family and repeats >= MIN_REPEATS and baseline_accuracy < 1:
            accuracy = (row.commonest - row.groups) / repeats
            scores[row.family, dependent] = max(accuracy - baseline_accuracy, 0) / (
                1 - baseline_accuracy
            )
    return scores


def _infer_entity_keys(scores: Scores, profile: Profile) -> list[str]:
    """Choose one key from each group of mutually dependent fields (peers), preferring a well-populated integer.

    Fields that change together, such as an address and its postal code, also strongly determine each other. They do
    not form a separate entity as long as they are also weak peers of a better key.

    Candidates are ranked by all the fields they determine, not just their peers. Otherwise a city would outrank the
    store it belongs to, because it is also a weak peer of its state and country.
    """

    def find_peers(field: str, min_score: float) -> set[str]:
        return {
            other
            for other in FIELDS
            if min(scores[field, other], scores[other, field]) >= min_score
        }

    def score_candidate(field: str) -> tuple[bool, float]:
        max_filled_rows = max(
            profile[other].filled_rows
            for other in find_peers(field, WEAK_DEPENDENCY_THRESHOLD)
        )
        is_id = profile[field].suggested_type == "integer" and profile[
            field
        ].filled_rows >= max_filled_rows * (1 - TIE_TOLERANCE)
        total_score = sum(
            scores[field, other]
            for other in FIELDS
            if scores[field, other] >= WEAK_DEPENDENCY_THRESHOLD
        )
        return is_id, total_score * profile[field].filled_rows

    strong_peer_fields = {
        field for field in FIELDS if find_peers(field, STRONG_DEPENDENCY_THRESHOLD)
    }
    keys, visited = [], set()
    for field in sorted(
        (
            field
            for field in FIELDS
            if find_peers(field, WEAK_DEPENDENCY_THRESHOLD) & strong_peer_fields
        ),
        key=score_candidate,
        reverse=True,
    ):
        peer_group = {field} | find_peers(field, WEAK_DEPENDENCY_THRESHOLD)
        if not peer_group & visited:
            keys.append(field)
        visited |= peer_group
    return keys


def _find_best_determinant(
    field: str, keys: Sequence[str], scores: Scores, profile: Profile
) -> str | None:
    """Return the key that best determines `field`, if any.

    Ties go to the lowest-cardinality key, since the others determine the field transitively through it.
    """
    if field in keys:
        return field
    min_score = max(
        [
            WEAK_DEPENDENCY_THRESHOLD,
            *(scores[key, field] - TIE_TOLERANCE for key in keys),
        ]
    )
    best_keys = [key for key in keys if scores[key, field] >= min_score]
    return min(best_keys, key=lambda key: profile[key].distinct_values, default=None)


def _infer_parent_levels(
    pairs: Iterable[tuple[str, str]], scores: Scores, profile: Profile
) -> dict[str, str]:
    """Map each determinant in `pairs` to its parent level: the most granular coarser field that it determines."""
    rollup_pairs = [
        pair
        for pair in pairs
        if scores[pair] >= STRONG_DEPENDENCY_THRESHOLD > scores[pair[::-1]]
    ]
    return dict(sorted(rollup_pairs, key=lambda pair: profile[pair[1]].distinct_values))


def _infer_attribute_hierarchies(
    df: DataFrame, key_by_field: Mapping[str, str | None], profile: Profile
) -> dict[str, str]:
    """Infer hierarchies among each entity's text attributes, using the first row per member as a load does."""
    text_fields_by_key = defaultdict(list)
    for field, key in key_by_field.items():
        if key not in (None, field) and profile[field].suggested_type == "text":
            text_fields_by_key[key].append(field)
    # Union the members of all entities into one DataFrame, each populating only its own attributes.
    members_df = df.limit(0)
    for key, fields in text_fields_by_key.items():
        entity_df = first_row_per_key(
            df.filter(f"{key} != ''").select("row_id", key, *fields), [key], ["row_id"]
        )
        members_df = members_df.unionByName(entity_df, allowMissingColumns=True)
    members_df = checkpoint(members_df)
    member_profile = _build_profile(checkpoint(value_counts(members_df)))
    levels = {
        field
        for field, stats in member_profile.items()
        if stats.filled_rows >= MEMBERS_PER_LEVEL * stats.distinct_values
    }
    pairs = [
        pair
        for fields in text_fields_by_key.values()
        for pair in permutations(fields, 2)
        if levels.issuperset(pair)
    ]
    return _infer_parent_levels(
        pairs, _score_dependencies(members_df, pairs, member_profile), member_profile
    )


def _infer_role(field: str, key: str | None, scores: Scores, profile: Profile) -> str:
    data_type = profile[field].suggested_type
    if field == key:
        return "key"
    if key:
        return (
            "attribute"
            if scores[key, field] >= STRONG_DEPENDENCY_THRESHOLD
            else "changing_attribute"
        )
    if not profile[field].filled_rows:
        return "unused"
    if data_type == "date":
        return "calendar"
    return (
        "degenerate"
        if data_type == "text" or field.split("_")[-1] == "id"
        else "measure"
    )


def _infer_lookups(
    key_by_field: Mapping[str, str | None],
    parents: Mapping[str, str],
    profile: Profile,
    overlaps: set[tuple[str, str]],
) -> dict[str, str]:
    """Assign a lookup table to each text attribute that has low cardinality or a parent level in a hierarchy."""
    lookup_fields = [
        field
        for field, key in key_by_field.items()
        if key not in (None, field) and profile[field].suggested_type == "text"
        if field in parents
        or profile[field].distinct_values * MEMBERS_PER_LABEL
        <= profile[key].distinct_values
    ]
    lookups = {}
    for field in lookup_fields:
        overlapping_fields = [
            other
            for other in lookup_fields
            if {(field, other), (other, field)} <= overlaps
        ]
        lookups[field] = (
            min(field, *overlapping_fields).split("_")[-1]
            if overlapping_fields
            else field
        )
    return lookups


def _infer_entity_names(key_by_field: Mapping[str, str | None]) -> dict[str, str]:
    """Map each key to an entity name: the most common prefix of its fields, or the key itself if that is taken."""
    entity_names: dict[str, str] = {}
    for key in filter(None, dict.fromkeys(key_by_field.values())):
        ((prefix, _),) = Counter(
            field.split("_")[0] for field in FIELDS if key_by_field[field] == key
        ).most_common(1)
        entity_names[key] = key if prefix in entity_names.values() else prefix
    return entity_names


def _infer_grain(staged_df: DataFrame, grain_fields: Sequence[str]) -> tuple:
    distinct_count, row_count = (
        staged_df.groupBy(*map(cleaned, grain_fields))
        .count()
        .agg(count_if(col("count") > 0), zeroifnull(F.sum("count")))
        .first()
    )
    candidate = ",".join(grain_fields) or None
    grain = candidate if candidate and distinct_count == row_count else "row_id"
    return (
        grain,
        FACT,
        "grain",
        None,
        row_count,
        candidate,
        distinct_count / row_count if row_count else None,
    )
