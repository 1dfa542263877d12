"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from runrate.llm.queries import BYTE_VOCABULARY
from runrate.llm.tokenizer import vocabulary_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces   three \n\n \nlines\t tab\r\n end ",
    "It's 12,345 o'clock; they'RE here 's",
    "naïve Éa  b  c\u3000 d\u0085 e ΟΔΟΣ İ é \u0301x",
    "日本語のテキスト 😀 𓀀 ▁ ▁x▁ ",
    "nul\x00 and \x1f control <|endoftext|> <s> </s> <unk>",
    "x" * 5000,
]

# Extra columns whose names collide with the operators' internal or output columns.
COLLIDING_COLUMNS = (
    "key row digest score fingerprint keep_id length ids piece offset origin fold toxic ages"
    " passages parts n_tokens group sequence_id text_sha256 component_id draw"
).split()


def generate_text(seed, num_words, syllables="ka lo mi ne ru sa ti vo pe du"):
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows():
    """Return edge-case texts, a very long text, a duplicate row, and reused, negative and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 60_000),
                *(generate_text(n, 40) for n in range(2, 12)),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-2][0], "same id"),
        (-7, "below zero"),
        (None, "no id"),
    ]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` tuples and add ``COLLIDING_COLUMNS``."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = dict.fromkeys(COLLIDING_COLUMNS, lit("extra"))
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def row_multiset(df, *columns):
    """Count the occurrences of each row, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def write_documents(folder, rows):
    """Write ``(doc_id, text)`` tuples as the ``documents`` table and return the folder path."""
    ids, texts = zip(*rows)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), folder / "documents.parquet"
    )
    return str(folder)


def reference_token_ids(texts, vocabulary=BYTE_VOCABULARY):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(vocabulary)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
