"""Small test corpora and helpers. All texts here, including the malformed ones, are synthetic."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df
from tillcast.llm.corpus import DOCUMENTS

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly wh".split(),
    "de": "sch ung keit ver ge ein ch ber zu lich pf tz ö ü ä".split(),
    "fr": "eau oi ment que é è eux ier elle ç aux ré ê ou ai".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to is that",
    "de": "der die und von mit das",
    "fr": "le la et des les pour",
}

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "cell code content count decoded fingerprint group ids kept key key_0 lang_pred leader length n_tokens n_words "
    "number offset origin piece place position range rejected row rows score Shard slot start token_ids tree x a.b"
).split()


def generate_text(seed, num_words=120, lang="en"):
    """Generate deterministic text of synthetic words, split into sentences and paragraphs."""
    rng = random.Random(seed)
    sentences = []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(6, 18))
        sentence_words = [
            (
                rng.choice(FUNCTION_WORDS[lang].split())
                if rng.random() < 0.3
                else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))
            )
            for _ in range(sentence_length)
        ]
        sentences.append(
            " ".join(sentence_words).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        num_words -= sentence_length
    return "".join(sentences).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "Two words",
    "12345 678 ### 90",
    "It's   they'll\n\n\n  done ,  isn't it?!  \n",
    "a  b   c　 \nd\x85 e\x1c \x00 f",
    "Ünïcödé ΟΔΟΣ. İı 日本語のテキスト 👩‍👩‍👧 é ́x",
    "before<|endoftext|>after \n <|endoftext|> <|startoftext|>.",
    "x" * 3000 + "ab" * 2000,
    "again and again " * 400,
    generate_text("long", 30_000),
]


def make_edge_case_rows():
    """Build rows with edge-case texts, nulls in every column, duplicate texts and rows, and a non-unique id."""
    rows = [(n, text, "en", "web") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + n, generate_text(n, lang=lang), lang, "web")
        for n, lang in enumerate([*SYLLABLES] * 14)
    ]
    rows += [
        (-5, generate_text(0), None, None),
        (2**62, generate_text(0), "en", None),
        (None, generate_text(1, lang="de"), None, "web"),
    ]
    rows += [
        (None, generate_text("unnamed"), "en", "web"),
        (None, None, None, None),
    ] * 2
    rows += [(300, generate_text("twice"), "en", "web")] * 3 + [
        (300, generate_text("other"), "en", "web")
    ]
    return rows


def documents(spark, rows):
    """Build a documents DataFrame from texts or from (id, text, language, source) tuples."""
    records = [
        row if isinstance(row, tuple) else (n, row, "en", "web")
        for n, row in enumerate(rows)
    ]
    return make_df(
        spark,
        DOCUMENTS.ddl,
        [(*row, None if row[1] is None else len(row[1])) for row in records],
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def load_reference_encoder(path):
    """Return a function that encodes a full text to token ids in one call to the tokenizers library."""
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
