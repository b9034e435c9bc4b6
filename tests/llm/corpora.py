"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
import regex

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Make small tables behave like large ones by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "?!",
    "a",
    "  two  spaces \t and a tab\r\n",
    " " * 70 + "indented" + " " * 33,
    "It's they'RE don't 'll ''s x's!'s",
    "1,234.50 ３４ ½ x²",
    "ΟΔΟΣ İstanbul ǅ ß ﬁ",
    "e\u0301 e \u0301 <\u0338 한",
    "no\u00a0 break\u3000 wide\u2028 line\x85 next\x1f unit",
    "陳大文的訂單。 🧬🧬 \U0010ffff \x00 \ufffd",
    "▁marked ▁ ▁▁",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext| <s></s><unk><0x0A>",
    "x" * 3000,
    "ab" * 2000 + "=" * 999,
]


def generate_prose(seed, num_words):
    """Generate synthetic text with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    syllables = "an be co di el fa gu ho in jo ka lé mo nu or pi qua ré st tü".split()

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "a", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(
            [""] * 10 + [",", "."]
        )

    return " ".join(generate_word() for _ in range(num_words)).capitalize()


def edited(text, edit_rate, seed):
    """Return the text with each word replaced with probability `edit_rate`."""
    rng = random.Random(seed)
    return " ".join(
        f"edit{rng.randrange(10**6)}" if rng.random() < edit_rate else word
        for word in text.split()
    )


def documents(spark, texts):
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_clashing_columns(df, *names):
    """Add columns whose names collide with operators' internal columns, plus one whose name needs quoting."""
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in (*names, "a.b")))


def shingle_counts(text, width=5):
    """Count the occurrences of each shingle in the text (pure-Python reference implementation)."""
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return Counter(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
