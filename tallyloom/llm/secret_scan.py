"""Finding credentials in text, and telling one owner's live ones from the examples that everybody copies.

Patterns alone cannot tell the two apart, as the sample key of a tutorial looks just like a real one. Who holds
a value can: an example turns up in the repositories of many owners, while a leaked key stays with its owner and
a few forks. Values are known by their fingerprints only, so no secret is shuffled, stored or returned.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    expr,
    get,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyloom.llm.documents import (
    document_key,
    join_findings,
    evaluate_once,
    text_or_empty,
)
from tallyloom.llm.tables import store
from tallyloom.operators.skew import join_salted


@dataclass(frozen=True)
class SecretPattern:
    """A `value` that directly follows a `lead`. Neither pattern may have a capturing group or match the empty text.

    Matches are leftmost and do not overlap; those with a value under `min_length` are then dropped. A live-looking
    value changes between letters and digits `min_mixing` times or more. The candidates of a pattern that is not
    `always_reported` are too unspecific to name, unless they prove to be live.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1
    min_mixing: int = 0
    always_reported: bool = True


@dataclass(frozen=True)
class ExampleRule:
    """A value is a copied example if it has this many owners and repositories, and no owner has more than this share."""

    owners: int = 3
    repositories: int = 5
    top_owner_share: float = 0.75


# Values assigned to a telling name, access key ids, long hexadecimal numbers, and any other long token.
DEFAULT_PATTERNS = (
    SecretPattern(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=12,
        min_mixing=1,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}", min_mixing=2),
    SecretPattern(
        "token", "[A-Za-z0-9+/_-]{20,}={0,2}", min_mixing=4, always_reported=False
    ),
)
# Words and runs by which authors mark a value as not real.
PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxxx|12345678|abcdefgh"
LETTER_DIGIT_BOUNDARY_PATTERN = "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"
MIN_BITS_PER_CHARACTER = 2.5
LIVE, EXAMPLE, INERT = "live", "example", "inert"


def scan_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    patterns: Sequence[SecretPattern] = DEFAULT_PATTERNS,
    rule: ExampleRule | None = None,
) -> DataFrame:
    """Per row: `doc_id` and its `spans`, by start and then in the order of the patterns.

    A span has a `kind`, a `start` and an exclusive `end` in code points from 0, the `fingerprint` of its value, the
    `n_repositories` and `n_owners` that hold this value anywhere in `docs`, and a `verdict`. That is 'example' for
    a widely copied value, else 'live' if it looks random and is no placeholder, else 'inert'. Besides the spans of
    the patterns, which stay whatever their verdict, every live value gets a span of the kind 'live'.
    `start` is that of the value. `match_start` is that of the lead, and equals `start` for a kind that has none.

    A null or empty text has no spans. All rows without an owner count as one owner, and an owner's rows without a
    repository as one repository, which errs towards 'live'. Repeated rows are each returned, and add no owner or
    repository. Other columns are ignored, and no rows give no rows. Time is n log n in the length of a text.
    """
    scanned = _scan_documents(docs, owner, repository, patterns)
    candidates = scanned.select("row", "doc_id", inline("candidates"))
    holders = store(_aggregate_ownership(scanned, rule or ExampleRule()))
    verdict = (
        when(col("widely_copied"), EXAMPLE)
        .when(col("looks_live"), LIVE)
        .otherwise(INERT)
    )
    judged = join_salted(candidates, holders.hint("merge"), "fingerprint").withColumn(
        "verdict", verdict
    )

    reported = [
        number for number, pattern in enumerate(patterns) if pattern.always_reported
    ]
    as_matched = when(col("pattern").isin(reported), col("pattern"))
    as_live = when(col("verdict") == LIVE, len(patterns))
    kind = get(lit([*(pattern.kind for pattern in patterns), LIVE]), "rank").alias(
        "kind"
    )
    # A live span has no lead, so a value that several patterns find still gets only one.
    match_start = when(col("rank") == len(patterns), col("start")).otherwise(
        col("match_start")
    )
    fields = ["start", "end", "fingerprint", "n_repositories", "n_owners", "verdict"]
    span = struct(kind, *fields, match_start.alias("match_start")).alias("span")
    found = (
        judged.withColumn("rank", explode(array_compact(array(as_matched, as_live))))
        .groupBy("row")
        .agg(
            sort_array(collect_set(struct("start", "rank", span)))["span"].alias(
                "spans"
            )
        )
    )
    rows = scanned.select("row", "doc_id").join(found.hint("merge"), "row", "left")
    return rows.select("doc_id", coalesce("spans", array()).alias("spans"))


def compute_secret_ownership(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    patterns: Sequence[SecretPattern] = DEFAULT_PATTERNS,
    rule: ExampleRule | None = None,
) -> DataFrame:
    """Per `fingerprint` of a candidate: `n_repositories`, `n_owners`, `top_owner_share` and whether it is `widely_copied`.

    This is the table behind the verdicts of `scan_secrets`, and treats odd rows alike. Its widely copied values
    make an allow list for other scanners.
    """
    return _aggregate_ownership(
        _scan_documents(docs, owner, repository, patterns), rule or ExampleRule()
    )


def find_live_credentials(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    patterns: Sequence[SecretPattern] = DEFAULT_PATTERNS,
    rule: ExampleRule | None = None,
) -> DataFrame:
    """What to revoke: per `owner` and live `fingerprint`, the owner's `n_repositories` and `n_places` that hold it.

    `first_place` has the least `doc_id` and `start`, and the `end`. `n_owners` is above 1 if others hold it too.
    Verdicts and odd rows are as in `scan_secrets`; repeated rows add places but no repositories.
    """
    rows = docs.select("doc_id", owner, repository, "text").toDF(
        "doc_id", "owner", "repository", "text"
    )
    # The scan hands ids back as they are, so names that travel inside them need no join.
    named = rows.select(struct("doc_id", "owner", "repository").alias("doc_id"), "text")
    scanned = scan_secrets(named, "doc_id.owner", "doc_id.repository", patterns, rule)
    return (
        scanned.select("doc_id.*", inline("spans"))
        .filter(col("kind") == LIVE)
        .groupBy("owner", "fingerprint")
        .agg(
            expr("count(DISTINCT xxhash64(repository)) AS n_repositories"),
            expr("count(*) AS n_places"),
            F.min(struct("doc_id", "start", "end")).alias("first_place"),
            expr("max(n_owners) AS n_owners"),
        )
    )


def redact_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    patterns: Sequence[SecretPattern] = DEFAULT_PATTERNS,
    rule: ExampleRule | None = None,
    verdicts: Sequence[str] = (LIVE,),
    mask: str = "<redacted>",
) -> DataFrame:
    """The documents with the `mask` in place of each span of `scan_secrets` that has one of the `verdicts`.

    By default live credentials go, and the examples that tutorials rely on stay. Spans that overlap or touch share
    one mask. A text without such a span is unchanged, be it null or empty. Repeated rows and those with a null id are
    each returned, and no rows give no rows. Other columns are kept, and an `n_chars` is brought up to date where the
    text changes. Time is n log n in the length of a text, however many spans it has.
    """
    keyed = docs.select(document_key(), owner, repository, "text").toDF(
        "doc_id", "owner", "repository", "text"
    )
    spans = scan_secrets(keyed, "owner", "repository", patterns, rule).selectExpr(
        "doc_id AS key", "inline(spans)"
    )
    earlier = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reached = spans.filter(col("verdict").isin(*verdicts)).withColumn(
        "reach", F.max("end").over(earlier)
    )
    gap = expr(
        "IF(start <= reach, NULL, struct(coalesce(reach, 0) AS start, start AS end))"
    )
    cuts = reached.groupBy("key").agg(
        sort_array(collect_list(gap)).alias("gaps"), F.max("end").alias("rest")
    )

    text = col("row.text")
    is_cut = col("gaps").isNotNull()
    gaps = array_append(
        "gaps", struct(col("rest").alias("start"), F.length(text).alias("end"))
    )
    masked = when(is_cut, array_join(_extract_span_texts(text, gaps), mask)).otherwise(
        text
    )
    rows = join_findings(docs, store(cuts), "left").withColumn("masked", masked)
    row = col("row").withField("text", col("masked"))
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_cut, length).otherwise(col("row.n_chars"))
        )
    return rows.select(inline(array(row)))


def format_spans(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, joined by commas."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def _scan_documents(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    patterns: Sequence[SecretPattern],
) -> DataFrame:
    """The only pass over the texts: each `row` with its owner, its repository and its `candidates`."""
    texts = docs.select(
        "doc_id", xxhash64(owner), xxhash64(repository), text_or_empty()
    )
    found = [
        _find_candidates(col("text"), pattern, number)
        for number, pattern in enumerate(patterns)
    ]
    rows = texts.toDF("doc_id", "owner", "repository", "text").withColumn(
        "candidates", concat(*found)
    )
    return store(rows.drop("text").withColumn("row", monotonically_increasing_id()))


def _aggregate_ownership(scanned: DataFrame, rule: ExampleRule) -> DataFrame:
    """Each step adds up before it shuffles, so a value that a third of all rows hold fills no task."""
    held = scanned.select(
        explode("candidates.fingerprint").alias("fingerprint"), "owner", "repository"
    ).distinct()
    holders = (
        held.groupBy("fingerprint", "owner")
        .count()
        .groupBy("fingerprint")
        .agg(
            expr("sum(count) AS n_repositories"),
            expr("count(*) AS n_owners"),
            expr("max(count) / sum(count) AS top_owner_share"),
        )
    )
    spread_out = (col("n_owners") >= rule.owners) & (
        col("n_repositories") >= rule.repositories
    )
    return holders.withColumn(
        "widely_copied", spread_out & (col("top_owner_share") <= rule.top_owner_share)
    )


def _find_candidates(text: Column, pattern: SecretPattern, number: int) -> Column:
    """No function gives the places of all matches, so they are added up from the matches and the gaps between them."""
    regex = f"{pattern.lead}({pattern.value})"

    def candidate(match: Column, end: Column) -> Column:
        value = match["value"]
        described = struct(
            lit(number).alias("pattern"),
            (end - F.length(match["whole"])).alias("match_start"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            # Padding, or the full stop of a sentence, does not make it another value.
            sha2(rtrim(value, lit(".=")), 256).alias("fingerprint"),
            _is_likely_secret(value, pattern).alias("looks_live"),
        )
        return when(F.length(value) >= pattern.min_length, described)

    def located(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
        )
        values = regexp_extract_all(text, lit(regex), 1)
        paired = zip_with(
            matches,
            values,
            lambda whole, value: struct(whole.alias("whole"), value.alias("value")),
        )
        found = array_compact(zip_with(paired, ends, candidate))
        return when(size(matches) > 0, found).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(regex), 0), located)


def _extract_span_texts(text: Column, spans: Column) -> Column:
    """At four bytes a code point each span is found at once, where `substring` would count from the start each time."""

    def excerpt(wide: Column, span: Column) -> Column:
        part = substring(wide, 4 * span["start"] + 1, 4 * (span["end"] - span["start"]))
        # Decoding drops one byte order mark, which must not be the text's own.
        return decode(concat(lit(BOM_UTF32_BE), part), "UTF-32")

    return evaluate_once(
        encode(text, "UTF-32"),
        lambda wide: transform(spans, lambda span: excerpt(wide, span)),
    )


def _prefix_sums(numbers: Column) -> Column:
    """By doubling, for appending sum after sum to an array would take quadratic time."""

    def add_earlier(sums: Column, power: Column) -> Column:
        distance = call_function("shiftleft", lit(1), power)
        return transform(
            sums, lambda total, at: total + coalesce(get(sums, at - distance), lit(0))
        )

    def summed(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), F.length(F.bin(size(values))) - 1), values, add_earlier
        )

    return evaluate_once(numbers, summed)


def _is_likely_secret(value: Column, pattern: SecretPattern) -> Column:
    def add_bits(bits: Column, character: Column) -> Column:
        share = 1 - F.length(replace(value, character)) / F.length(value)
        return bits - share * log2(share)

    characters = array_distinct(regexp_extract_all(value, lit("(?s)."), 0))
    mixed = (
        regexp_count(value, lit(LETTER_DIGIT_BOUNDARY_PATTERN)) >= pattern.min_mixing
    )
    return (
        mixed
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & (aggregate(characters, lit(0.0), add_bits) >= MIN_BITS_PER_CHARACTER)
    )
