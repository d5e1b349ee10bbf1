"""Small test corpora and pure-Python reference implementations. All text is synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "key row document digest length piece spans score host page hits rate _salt a.b".split()
_SYLLABLES = "ka lo mi ru ten sa vor el din pu gra ost".split()


def prose(seed, words, syllables=_SYLLABLES):
    rng = random.Random(seed)
    syllable_counts = [rng.randint(1, 4) for _ in range(words)]
    return " ".join(
        "".join(rng.choices(syllables, k=count)) for count in syllable_counts
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def edge_case_documents():
    """Return rows with null, empty, blank or long text, null or duplicate IDs, and Unicode."""
    text = prose("odd", 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, " "),
        (5, text),
        (5, text),
        (-6, text.replace(" ", " \r\n\x0b\x0c")),
        (None, text),
        (None, prose("no id", 50)),
        (None, prose("no id", 50)),
        (7, prose("one id", 40)),
        (7, prose("two texts", 40)),
        (8, f" {text}"),
        (9, text.upper()),
        (
            10,
            "naïve\u00a0café \u2003 日本語 🙂\x00 nul\x1c \u0085x <|endoftext|> it's  'll \n\n",
        ),
        (11, "three short words"),
        (12, "three short\twords"),
        (13, prose("long", 60_000)),
        (2**62, "x" * 5_000),
    ]


def table(spark, rows, schema="doc_id bigint, text string", clashing=False):
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    return df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES if clashing)
    )


def write_table(folder, name, rows, **types):
    records = [dict(zip(types, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(types)), folder / f"{name}.parquet"
    )


def read_rows(data_dir, name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id):
    return doc_id is None, doc_id or 0


def brute_force_near_duplicates(rows, threshold=0.8, shingle_size=5):
    """Compare all pairs and return (ID, cluster ID, cluster size, match count) for each row."""
    shingle_sets = []
    for _, text in rows:
        words = split_into_words(text)
        starts = range(max(len(words) - shingle_size, 0) + 1)
        shingle_sets.append({hash(tuple(words[i : i + shingle_size])) for i in starts})
    degrees = Counter()
    clusters = [{node} for node in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if min_size / max_size < threshold:
            continue
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap / (min_size + max_size - overlap) >= threshold:
            degrees.update((a, b))
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    return [
        (
            rows[node][0],
            min((rows[i][0] for i in cluster), key=id_order),
            len(cluster),
            degrees[node],
        )
        for node, cluster in enumerate(clusters)
    ]


def brute_force_substring_dedup(rows, window):
    """Return (ID, word count, words outside duplicated windows) for each row."""
    docs = [tuple(split_into_words(text)) for _, text in rows]
    offsets = [range(len(words) - window + 1) for words in docs]
    counts = Counter(
        words[i : i + window] for words, starts in zip(docs, offsets) for i in starts
    )
    result = []
    for (doc_id, _), words, starts in zip(rows, docs, offsets):
        duplicate_starts = [i for i in starts if counts[words[i : i + window]] > 1]
        removed = {pos for i in duplicate_starts for pos in range(i, i + window)}
        result.append(
            (doc_id, len(words), [w for i, w in enumerate(words) if i not in removed])
        )
    return result
