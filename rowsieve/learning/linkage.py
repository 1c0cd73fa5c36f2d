"""Resolve customer ids to people and merge each person's records into a golden record.

Two ids form a candidate link if they share a contact and their names match up to typos. Ids are
blocked on an exact key: the contact plus the name with up to one letter deleted. Each is compared
only with the block's smallest id, by the edit distance of their full names. There is no pairwise
join, so a placeholder address shared by millions of ids costs no more per id than a private one.

Link confidence is estimated without labels. Candidates are grouped into a few evidence patterns: by
contact type, by contact frequency, and by whether the names match exactly. The province serves as
an independent check. It nearly always agrees between versions of one id, and only by chance between
unrelated customers, so where a pattern's agreement rate falls between the two gives its true match
rate. This distinguishes different people with the same name and a placeholder address from one
person who signed up twice with a shared office mailbox.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    encode,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    log2,
    lower,
    nullif,
    nvl,
    overlay,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    try_divide,
    try_validate_utf8,
    when,
    xxhash64,
)

from rowsieve.functions.columns import map_of
from rowsieve.functions.numeric import clamp
from rowsieve.functions.text import matches
from rowsieve.operators.components import connected_components
from rowsieve.operators.duplicates import with_first_values
from rowsieve.operators.skew import adaptive_lookup_join, lookup_join
from rowsieve.plans.customers import normalize_contact
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import EMAIL_PATTERN
from rowsieve.plans.validation import with_province
from rowsieve.session import run_concurrently
from rowsieve.sources.workspace import Scratch, materialize

MIN_LINK_CONFIDENCE = 0.8
# Normalized edit distances up to which names count as typos, and above which they are dissimilar.
TYPO_EDITS, UNLIKE_EDITS = 0.2, 0.5
CONTACT_FIELDS = ("email", "phone")
PROFILE_FIELDS = ("customer_name", *CONTACT_FIELDS, "province")
EVIDENCE_COLUMNS = ("field", "crowd", "same_name")

# The number of ids per contact at which the prior confidence is 0.5, and the prior's weight as a
# pseudo-count of observed candidates.
_PRIOR_CROWD, _PRIOR_WEIGHT = 100, 20
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_PLAIN = "aaaaaaceeeeiiiinoooooouuuuyy"


def link_customers(customers: DataFrame, provinces: Provinces) -> DataFrame:
    """Return one row per ``customer_id`` with its ``person_id``, ``n_ids`` and golden record."""
    records = materialize(normalize_records(customers, provinces), "customer-records")
    with Scratch(customers.sparkSession, "linkage") as scratch:
        personal_records = _exclude_shared_accounts(records, scratch)
        candidates = scratch.materialize(
            generate_candidate_links(personal_records, scratch)
        )
        # One row per evidence pattern: 2 contact types, 32 frequency buckets, 2 name match types.
        trusted_patterns = estimate_link_confidence(
            candidates, personal_records
        ).filter(col("trust") >= MIN_LINK_CONFIDENCE)
        links = candidates.join(
            broadcast(trusted_patterns), list(EVIDENCE_COLUMNS), "left_semi"
        )
        clusters = connected_components(
            records.select("customer_id").distinct(),
            links.select("customer_id", "anchor_id"),
        )
    person_mapping = materialize(
        clusters.toDF("customer_id", "person_id", "n_ids"), "people"
    )
    golden_records = build_golden_records(
        lookup_join(records, person_mapping, ["customer_id"])
    )
    merged = lookup_join(person_mapping, golden_records, ["person_id"])
    return merged.select(*person_mapping.columns, *PROFILE_FIELDS, "updated_at")


def normalize_records(customers: DataFrame, provinces: Provinces) -> DataFrame:
    """Normalize each field, set invalid values to null, and add ``name_key`` for name matching."""
    name = _normalize_name(col("customer_name"))
    normalized = with_province(customers, provinces).select(
        "record_id",
        "customer_id",
        "updated_at",
        nullif(name, lit("")).alias("customer_name"),
        normalize_contact("email", EMAIL_PATTERN).alias("email"),
        _normalize_phone(col("phone")).alias("phone"),
        col("province_std").alias("province"),
    )
    return normalized.withColumn("name_key", _to_name_key(col("customer_name")))


def generate_candidate_links(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``customer_id`` to ``anchor_id`` links with their evidence and ``province_agrees``."""
    base_email = regexp_replace("email", r"[+][^@]*+@", "@")
    contacts = explode(map_of({"email": base_email, "phone": col("phone")}))
    name_variants = explode(
        array_distinct(array("name_key", nvl("usual_name", "name_key")))
    )
    contact_records = (
        records.withColumn("name_key", name_variants)
        .select(
            "record_id",
            "customer_id",
            "name_key",
            "province",
            contacts.alias("field", "contact"),
        )
        .filter("contact IS NOT NULL")
    )
    id_counts = contact_records.groupBy("contact").agg(
        count_distinct("customer_id").alias("holders")
    )
    frequency_bucket = F.pow(lit(4), floor(log2("holders") / 2)).cast("bigint")
    contact_buckets = id_counts.filter("holders > 1").select(
        "contact", frequency_bucket.alias("crowd")
    )
    shared_contacts = lookup_join(contact_records, contact_buckets, ["contact"]).filter(
        "crowd IS NOT NULL AND name_key <> ''"
    )

    keyed = _with_blocking_keys(scratch.materialize(shared_contacts))
    anchor_columns = {
        "anchor_id": "customer_id",
        "anchor_name": "name_key",
        "anchor_province": "province",
    }
    with_anchor = with_first_values(
        keyed, ["contact", "block"], ["customer_id", "record_id"], anchor_columns
    )
    return (
        with_anchor.filter("customer_id <> anchor_id")
        .filter(_normalized_edit_distance("name_key", "anchor_name") <= TYPO_EDITS)
        .withColumn("same_name", expr("name_key = anchor_name"))
        .groupBy("customer_id", "anchor_id", *EVIDENCE_COLUMNS)
        .agg(bool_or(expr("province = anchor_province")).alias("province_agrees"))
    )


def estimate_link_confidence(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """Estimate each evidence pattern's true match rate and return it as ``trust``."""
    chance_rate, within_person_rate = run_concurrently(
        records.sparkSession,
        [
            lambda: _province_agreement_rate(records),
            lambda: _province_agreement_rate(records, "customer_id"),
        ],
    )
    within_person_rate = 1.0 if within_person_rate is None else within_person_rate
    pattern_counts = candidates.groupBy(*EVIDENCE_COLUMNS).agg(
        count("province_agrees").alias("n_witnessed"),
        count_if("province_agrees").alias("n_agreeing"),
    )
    prior = _PRIOR_CROWD / (_PRIOR_CROWD + col("crowd"))
    if chance_rate is None or within_person_rate - chance_rate < 0.1:
        return pattern_counts.withColumn("trust", prior)
    n_observed = col("n_witnessed")
    n_true_matches = (col("n_agreeing") - chance_rate * n_observed) / (
        within_person_rate - chance_rate
    )
    confidence = (n_true_matches + _PRIOR_WEIGHT * prior) / (n_observed + _PRIOR_WEIGHT)
    return pattern_counts.withColumn("trust", clamp(confidence, 0.0, 1.0))


def build_golden_records(records: DataFrame) -> DataFrame:
    """Return one row per ``person_id``, applying survivorship rules to each field.

    Names use the most frequent spelling, since typos are rare. Contacts unique to the person take
    precedence over shared ones. Otherwise the latest value is used.
    """
    field_values = map_of({field: col(field) for field in PROFILE_FIELDS})
    candidates = (
        records.select(
            "person_id", "updated_at", explode(field_values).alias("field", "value")
        )
        .groupBy("person_id", "field", "value")
        .agg(count("*").alias("votes"), F.max("updated_at").alias("updated_at"))
    )
    candidates = materialize(candidates, "customer-values")
    field = col("field")
    person_counts = (
        candidates.filter(field.isin(*CONTACT_FIELDS)).groupBy("field", "value").count()
    )
    with_counts = lookup_join(
        candidates, person_counts.filter("count > 1"), ["field", "value"]
    )
    priority = struct(
        isnotnull("value"),
        isnull("count"),
        when(field == "customer_name", col("votes")),
        "updated_at",
        "value",
    )
    return with_counts.groupBy("person_id").agg(
        *(
            F.max(when(field == name, priority))["value"].alias(name)
            for name in PROFILE_FIELDS
        ),
        F.max("updated_at").alias("updated_at"),
    )


def _exclude_shared_accounts(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each id's modal name and drop shared accounts, which would transitively link their users.

    An account is shared if most of its names are dissimilar to the modal name. A lower distance
    threshold applies to names whose contacts differ from those of the modal name.
    """
    contact_aggs = (F.min(field).alias(field) for field in CONTACT_FIELDS)
    by_name = records.filter("name_key <> ''").groupBy("customer_id", "name_key")
    name_counts = scratch.materialize(
        by_name.agg(count("*").alias("votes"), *contact_aggs)
    )
    modal_names = name_counts.groupBy("customer_id").agg(
        F.max(struct("votes", "name_key", *CONTACT_FIELDS)).alias("usual"),
        count("*").alias("n_names"),
    )
    name_pairs = lookup_join(
        name_counts, modal_names.filter("n_names > 1"), ["customer_id"]
    ).filter("n_names > 1")
    distance = _normalized_edit_distance("name_key", "usual.name_key")
    same_contact = greatest(*(col(f) == col(f"usual.{f}") for f in CONTACT_FIELDS))
    is_dissimilar = distance > when(~same_contact, TYPO_EDITS).otherwise(UNLIKE_EDITS)
    accounts = name_pairs.groupBy(
        "customer_id", col("usual.name_key").alias("usual_name")
    ).agg((2 * count_if(is_dissimilar) > count("*")).alias("shared"))
    flagged = adaptive_lookup_join(
        records, scratch.materialize(accounts), ["customer_id"]
    )
    return flagged.filter("shared IS NOT TRUE")


def _normalized_edit_distance(left: str, right: str) -> Column:
    """Return the edit distance divided by the longer length. A transposition counts as one edit."""
    distance = levenshtein(left, right)
    is_anagram = sort_array(split(left, "")) == sort_array(split(right, ""))
    edits = when((distance == 2) & is_anagram, 1).otherwise(distance)
    return try_divide(edits, greatest(length(left), length(right)))


def _province_agreement_rate(records: DataFrame, *group_keys: str) -> float | None:
    """Return the probability that two records in a group share a province, using only counts."""
    n = col("count").cast("double")
    counts = (
        records.filter("province IS NOT NULL").groupBy(*group_keys, "province").count()
    )
    pair_counts = counts.groupBy(*group_keys).agg(
        F.sum(n * (n - 1)).alias("agreeing"),
        (F.sum(n) * (F.sum(n) - 1)).alias("possible"),
    )
    return pair_counts.agg(try_divide(F.sum("agreeing"), F.sum("possible"))).first()[0]


def _with_blocking_keys(contact_records: DataFrame) -> DataFrame:
    """Explode each record to one row per ``block``, a hash shared by names that match up to typos.

    Keys hash the name, as written or with repeated letters collapsed, with up to one letter
    deleted. This covers deletions, repeats, transpositions and substitutions while preserving
    letter order. An extra exact-match key links identical names even if fuzzy matches are rejected.
    """
    collapsed = regexp_replace("name_key", r"(.)\1++", "$1")
    variants = contact_records.withColumn(
        "form", explode(array_distinct(array("name_key", collapsed)))
    )
    positions = sequence(lit(1), length("form") + 1)
    deletion_hashes = transform(
        positions, lambda pos: xxhash64(overlay("form", lit(""), pos, 1))
    )
    blocking_keys = array_append(
        array_distinct(deletion_hashes), xxhash64("name_key", lit("identical"))
    )
    return variants.withColumn("block", explode(blocking_keys))


def _normalize_name(name: Column) -> Column:
    """Fix UTF-8 read as Latin-1, reorder ``Family, Given``; drop nicknames, symbols and padding."""
    words = transform(split(name, " "), _fix_mojibake)
    repaired = when(name.rlike("[ÂÃ]"), array_join(words, " ")).otherwise(name)
    reordered = regexp_replace(repaired, r"\A([^,]*+),([^,]*+)\z", "$2 $1")
    return trim(
        regexp_replace(reordered, r"""(?:"[^"]*+"|[^\p{L}\p{M}\p{N}'.-])++""", " ")
    )


def _fix_mojibake(word: Column) -> Column:
    as_bytes = encode(word, "ISO-8859-1").cast("string")
    return coalesce(
        when(matches(word, r"[\x00-\xff]*+"), try_validate_utf8(as_bytes)), word
    )


def _to_name_key(name: Column) -> Column:
    """Lowercase the name, strip Latin accents, and keep only letters and digits of any script."""
    unaccented = translate(lower(name), _ACCENTED, _PLAIN)
    return regexp_replace(
        unaccented, r"[^\p{L}\p{M}\p{N}]|\p{InCombiningDiacriticalMarks}", ""
    )


def _normalize_phone(phone: Column) -> Column:
    """Format a ten-digit phone number as ``+1-ddd-ddd-dddd``, dropping any extension."""
    digits = regexp_replace(phone, r"(?is)x.*|[^0-9x]+", "")
    pattern = r"\A1?([0-9]{3})([0-9]{3})([0-9]{4})\z"
    return when(digits.rlike(pattern), regexp_replace(digits, pattern, "+1-$1-$2-$3"))
