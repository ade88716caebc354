"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Texts are normalized into templates: case and punctuation are removed, and numbers, names and units become typed
placeholders (slots), however many words they span. Sliding windows over the templates are hash-joined. Matching
windows at the same offset form an alignment, which binds each slot of the item to a value in the document. If those
bindings are consistent and a few words match, the document is a reparameterised copy of the item. Name detection
depends on capitalization, so plain token windows are joined as well to match verbatim copies case-insensitively.

All logic uses DataFrame expressions. A fixed-size Bloom filter prunes the corpus map-side, so only windows that
are likely to match are shuffled, and a passage shared by many documents is aligned only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    forall,
    get,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from basketweave.cluster import materialize, materialize_with_metrics
from basketweave.llm.columns import document_key, document_text
from basketweave.llm.joins import (
    left_join_lookup,
    likely_members,
    materialize_for_join,
    exclude_documents,
)
from basketweave.operators.skew import lookup

WINDOW_SIZE = 8
MIN_ITEM_TOKENS = 5
# A leak must cover this many tokens of an item, or this fraction of a shorter item.
MIN_LEAKED_TOKENS = 13
MIN_LEAKED_FRACTION = 0.8
# Slots alone match any numeric table, so an alignment must also match words (fewer if it spans the whole item).
MIN_WORDS_PARTIAL_MATCH = 3
MIN_WORDS_FULL_MATCH = 2

# Kana and Han ideographs. They are written without spaces, so each character is a separate token.
CJK_RANGES = r"぀-ヿ㐀-鿿"
# Listing a-z first is a fast path that skips the slower Unicode checks for most characters.
LETTER_PATTERN = rf"[a-z[\pL\pM&&[^{CJK_RANGES}]]]"
# Placeholder IDs. Every other part of a template is the 64-bit hash of its word.
NUMBER, NAME, UNIT = 1, 2, 3
# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of money, proportion, length, mass, volume and time.
UNIT_WORDS = """
    $ € £ ¥ dollar dollars euro euros cent cents yen
    % percent ° degree degrees
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
""".split()

DIGITS_PATTERN = r"[0-9](?:[0-9.,]*[0-9])?"
# A lookahead on the first letter skips the word alternation at most positions.
NUMBER_INITIALS = "".join(sorted({word[0] for word in NUMBER_WORDS}))
NUMBER_WORD_PATTERN = (
    rf"(?i:(?=[{NUMBER_INITIALS}])(?:{'|'.join(NUMBER_WORDS)}))(?!{LETTER_PATTERN})"
)
CAPITALISED_WORD_PATTERN = rf"\p{{Lu}}\p{{Ll}}{LETTER_PATTERN}*+"
# Possessive quantifiers need no backtracking stack, so long phrases cannot cause a stack overflow.
NUMBER_PHRASE_PATTERN = rf"(?:{DIGITS_PATTERN}(?:[/:]{DIGITS_PATTERN})*+|{NUMBER_WORD_PATTERN})(?:(?:[ -]|(?<=hundred|thousand) and ){NUMBER_WORD_PATTERN})*+"
NAME_PHRASE_PATTERN = rf"{CAPITALISED_WORD_PATTERN}(?:[ -]{CAPITALISED_WORD_PATTERN})*+"
PHRASE_PATTERN = rf"(?! )(?:{NUMBER_PHRASE_PATTERN}|{NAME_PHRASE_PATTERN}|{LETTER_PATTERN}+|[$€£¥%°{CJK_RANGES}])"


def _placeholder(phrase: Column, value: Column) -> Column:
    is_multiword_number = (value.contains(" ") | value.contains("-")) & value.rlike(
        f"^{NUMBER_WORD_PATTERN}"
    )
    starts_with_digit = (value < ":") & (value >= "0")
    is_number = starts_with_digit | value.isin(NUMBER_WORDS) | is_multiword_number
    is_capitalised = (phrase != value) & (phrase != upper(phrase))
    slot = (
        when(is_number, NUMBER)
        .when(value.isin(UNIT_WORDS), UNIT)
        .when(is_capitalised, NAME)
    )
    return slot.otherwise(xxhash64(value))


def _is_slot(part: Column) -> Column:
    return part.between(NUMBER, UNIT)


def _tokens(values: Column | str) -> Column:
    return split(array_join(values, " "), "[ /:-]")


def tokenize_with_templates(texts: DataFrame, key: str) -> DataFrame:
    """Tokenize each text into two rows of ``key, templated, parts, values``, with equal-length arrays in each row.

    In the plain variant, the values are the lowercased tokens and the parts are their hashes. In the ``templated``
    variant, a multi-word name or number is a single value whose part is a placeholder. Any mixed-case word is treated
    as a name, even at the start of a sentence.
    """

    def make_variant(templated: bool, parts: str, values: str) -> Column:
        return struct(
            lit(templated).alias("templated"),
            col(parts).alias("parts"),
            col(values).alias("values"),
        )

    phrases = texts.select(
        key,
        regexp_extract_all(document_text(), lit(PHRASE_PATTERN), 0).alias("phrases"),
    )
    lowercased = phrases.withColumn(
        "values", split(lower(array_join("phrases", "\n")), "\n")
    )
    part_cols = {
        "hashes": transform("tokens", lambda token: xxhash64(token)),
        "template": zip_with("phrases", "values", _placeholder),
    }
    variants = array(
        make_variant(False, "hashes", "tokens"),
        make_variant(True, "template", "values"),
    )
    return (
        lowercased.withColumn("tokens", _tokens("values"))
        .withColumns(part_cols)
        .select(key, inline(variants))
    )


def _build_windows(tokenized: DataFrame) -> DataFrame:
    """Return one row per sliding window of ``width`` parts, with its ``start``, array slices and ``window`` hash.

    Template windows without slots are dropped, since they duplicate windows of the plain variant.
    """
    start, width = col("start"), col("width")
    last_start = size("parts") - width
    exploded = tokenized.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    n_slots = sum(
        ((width > n) & _is_slot(get("parts", start + n))).cast("int")
        for n in range(WINDOW_SIZE)
    )
    windows = exploded.filter(~col("templated") | (n_slots > 0))
    slices = {name: F.slice(name, start + 1, width) for name in ("parts", "values")}
    return windows.withColumns(slices).withColumn("window", xxhash64("parts"))


def _build_benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Build the windows of each distinct benchmark item, with the token ``positions`` that they span.

    Each item is tokenized both as written and lowercased; the lowercased form contains no names.
    """
    casings = benchmark.select(
        "item_id", explode(array(document_text(), lower(document_text()))).alias("text")
    )
    items = tokenize_with_templates(casings, "item_id").groupBy(
        "templated", "parts", "values"
    )
    derived_cols = {
        "item": xxhash64(_tokens("values")),
        "reading": xxhash64("templated", "parts", "values"),
        "length": size(_tokens("values")),
        "needed": least(
            lit(MIN_LEAKED_TOKENS), ceil(size(_tokens("values")) * MIN_LEAKED_FRACTION)
        ),
        "width": least(lit(WINDOW_SIZE), size("parts")),
    }
    items = (
        items.agg(F.min("item_id").alias("item_id"))
        .filter(size("parts") >= MIN_ITEM_TOKENS)
        .withColumns(derived_cols)
    )

    n_tokens = size(_tokens(array("value")))
    offset = (
        F.sum(n_tokens).over(Window.partitionBy("reading").orderBy("start")) - n_tokens
    )
    token_offsets = items.select(
        "reading", posexplode("values").alias("start", "value")
    ).withColumn("first", offset)
    positions = sequence("first", col("first") + size(_tokens("values")) - 1)
    windows = _build_windows(items).join(token_offsets, ["reading", "start"])
    return windows.withColumn("positions", positions).drop("reading", "value", "first")


def _find_candidate_excerpts(
    docs: DataFrame, item_windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Find each document's candidate windows. Documents with identical candidates share an ``excerpt`` hash."""
    tokenized = tokenize_with_templates(
        docs.select(document_key().alias("document"), "text"), "document"
    )
    windows = _build_windows(
        tokenized.withColumn("width", explode(lit(list(widths))))
    ).drop("parts", "width")
    hits = likely_members(windows, item_windows, "window").distinct()
    by_document = Window.partitionBy("document")
    start = col("start")
    templated = col("templated")
    min_starts = (
        when(cond, F.min(when(cond, start)).over(by_document))
        for cond in (templated, ~templated)
    )
    hits = hits.withColumn("start", start - coalesce(*min_starts))
    return hits.withColumn(
        "excerpt", bit_xor(xxhash64("start", "window", "values")).over(by_document)
    )


def _bindings_are_consistent(bindings: Column) -> Column:
    """Check that each item value maps to one document value, and that names and units map one-to-one.

    Mapped names are compared by their last word, since they may be prefixed by a title or a sentence's first word.
    """

    def maps_uniquely(entries: Column, source: str, target: str) -> Column:
        def to_pair(entry: Column) -> Column:
            last_name = when(
                entry["kind"] == NAME, substring_index(entry[target], " ", -1)
            )
            return array(entry[source], coalesce(last_name, entry[target]))

        return size(array_distinct(entries[source])) == size(
            array_distinct(transform(entries, to_pair))
        )

    non_numeric = F.filter(bindings, lambda binding: binding["kind"] != NUMBER)
    return maps_uniquely(bindings, "original", "found") & maps_uniquely(
        non_numeric, "found", "original"
    )


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join equal windows, adding the ``offset`` from the item's window to the excerpt's.

    Slot-only windows are matched only at offsets where a window containing a word already matched. This extends
    those alignments without cross-joining every number sequence in the corpus with every one in the benchmark.
    """
    is_slot_only = forall("parts", _is_slot)
    start = col("start")
    word_matches = lookup(
        doc_windows, item_windows.filter(~is_slot_only), "window"
    ).withColumn("offset", col("found_at") - start)
    anchors = (
        word_matches.filter("templated").select("excerpt", "item", "offset").distinct()
    )
    probes = lookup(anchors, item_windows.filter(is_slot_only), "item").withColumn(
        "found_at", start + col("offset")
    )
    return word_matches.unionByName(
        probes.join(doc_windows, ["excerpt", "window", "found_at"])
    )


def _find_leaks(excerpts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return ``excerpt, item_id, n_tokens, reparameterised`` per leaked item. Group size is bounded by item length."""
    doc_windows = excerpts.select(
        "excerpt",
        "window",
        col("start").alias("found_at"),
        col("values").alias("found"),
    )
    templated = col("templated")
    kind = get("parts", "n")
    matches = _match_windows(doc_windows.distinct(), item_windows).filter(
        templated | (col("values") == col("found"))
    )
    tokens = matches.select("*", posexplode("positions").alias("n", "position"))
    binding = struct(
        kind.alias("kind"),
        get("values", "n").alias("original"),
        get("found", "n").alias("found"),
    )
    # An unchanged name counts as a word, as it is often just the first word of a sentence.
    is_word = ~_is_slot(kind) | (
        (kind == NAME) & (binding["original"] == binding["found"])
    )
    alignments = tokens.groupBy(
        "excerpt", "item", "length", "needed", "templated", "offset"
    ).agg(
        F.min("item_id").alias("item_id"),
        collect_set("position").alias("aligned"),
        collect_set(when(_is_slot(kind), binding)).alias("bindings"),
        size(collect_set(when(is_word, col("found_at") + col("n")))).alias("n_words"),
    )
    min_words = when(size("aligned") == col("length"), MIN_WORDS_FULL_MATCH).otherwise(
        MIN_WORDS_PARTIAL_MATCH
    )
    # Plain alignments have no bindings, so verbatim windows count even if the surrounding slots are inconsistent.
    is_valid = (col("n_words") >= min_words) & _bindings_are_consistent(col("bindings"))
    aligned_tokens = alignments.filter(is_valid).withColumn(
        "position", explode("aligned")
    )
    n_tokens, n_verbatim = (
        size(collect_set(pos))
        for pos in ("position", when(~templated, col("position")))
    )
    return (
        aligned_tokens.groupBy("excerpt", "item", "needed")
        .agg(
            F.min("item_id").alias("item_id"),
            n_tokens.cast("long").alias("n_tokens"),
            (n_tokens > n_verbatim).alias("reparameterised"),
        )
        .filter(col("n_tokens") >= col("needed"))
    )


def _find_contaminated_docs(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``document, n_items, item_id, n_leaked_tokens, reparameterised`` for documents that leak an item."""
    item_windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark), widths=collect_set("width")
    )
    excerpts = materialize(
        _find_candidate_excerpts(
            docs, item_windows, sorted(metrics["widths"]) or [WINDOW_SIZE]
        )
    )
    largest_leak = F.min(struct(-col("n_tokens"), "reparameterised", "item_id"))
    leak_stats = (
        _find_leaks(excerpts, item_windows)
        .groupBy("excerpt")
        .agg(
            count("*").alias("n_items"),
            largest_leak["item_id"].alias("item_id"),
            F.max("n_tokens").alias("n_leaked_tokens"),
            largest_leak["reparameterised"].alias("reparameterised"),
        )
    )
    doc_excerpts = excerpts.select("document", "excerpt").distinct()
    return materialize_for_join(
        lookup(doc_excerpts, leak_stats, "excerpt").drop("excerpt")
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add contamination columns to ``docs`` by matching against ``benchmark``, a table of ``item_id, text``.

    A document leaks an item if its verbatim windows and consistent alignments cover ``MIN_LEAKED_TOKENS`` of the
    item's tokens, or ``MIN_LEAKED_FRACTION`` of them. Adds ``contaminated``, ``n_items`` and, for the item with the
    most leaked tokens, ``item_id``, ``n_leaked_tokens`` and ``reparameterised``. Ties are broken by preferring a
    verbatim leak, then the smallest id. Clean documents get false flags, zero counts and a null ``item_id``.

    An alignment may contain any proportion of slots. To avoid false positives on numeric tables, it must match
    ``MIN_WORDS_PARTIAL_MATCH`` words, or ``MIN_WORDS_FULL_MATCH`` if it spans the whole item. All but one of these
    words may be unchanged names.

    Null and empty texts are clean, and long texts are searched in full. Items with the same words are deduplicated.
    Items that are null or shorter than ``MIN_ITEM_TOKENS`` tokens are too generic to match. Each input row produces
    one output row, regardless of its id. With an empty benchmark, all documents are clean. Other columns pass through
    unless they have the same name as an output column.
    """
    return left_join_lookup(
        docs, document_key(), _find_contaminated_docs(docs, benchmark)
    ).withColumns(
        {
            "n_items": coalesce("n_items", lit(0)),
            "n_leaked_tokens": coalesce("n_leaked_tokens", lit(0)),
            "reparameterised": coalesce("reparameterised", lit(False)),
            "contaminated": col("n_items").isNotNull(),
        }
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows that ``flag_contamination`` considers clean, with their schema and values unchanged."""
    return exclude_documents(docs, _find_contaminated_docs(docs, benchmark))
