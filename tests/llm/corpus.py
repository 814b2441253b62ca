"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.helpers import make_df

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    score bits lang_pred held_out quality label shard slot row identity size start lane lap stream parts spans weight
    block epoch class_id node parent pivot digest content id hash position item_id ids to kind count gram _word _salt
    common rare lengths salt carried_0 owed run
""".split()


def random_text(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate random lowercase words. Texts from different seeds are very unlikely to share a phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def random_cjk_text(seed, num_chars):
    """Generate random CJK ideographs with no whitespace."""
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5600), k=num_chars))
    )


def replace_words(text, positions, prefix="x"):
    """Replace the word at each given position with `prefix` followed by its index."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_documents(texts):
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_corpus_df(spark, rows):
    return make_df(spark, COLUMNS, rows)


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


# Covers nulls in every column, blank and very long texts, a very long word, duplicate texts and rows, and extreme IDs.
EDGE_CASE_ROWS = [
    document(1, random_text(1, 90)),
    document(2, random_text(1, 90), source=None),
    document(3, None, lang=None, source=None),
    document(4, ""),
    document(5, " \t\r\n\x0b\x0c"),
    document(6, random_text(6, 200_000), source="books"),
    document(7, "y" * 50_000),
    document(8, "Ünï İß ẞ 漢字 😀 x  \x00 <|endoftext|>\n\n  end ", lang="xx"),
    document(9, random_text(9, 40)),
    document(9, random_text(9, 40)),
    document(None, random_text(10, 30)),
    document(-(2**63), "12 34"),
    document(2**63 - 1, "one"),
]
