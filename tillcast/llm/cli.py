"""Command-line interface. Each command reads one Parquet table and writes its result to a new directory."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.errors import InputError
from tillcast.llm import (
    bpe,
    html_text,
    language,
    merkle,
    packing,
    quality,
    sharding,
    simhash,
    token_counts,
)
from tillcast.llm.token_files import write_token_files
from tillcast.llm.tokenizing import END_ID
from tillcast.session import build_session
from tillcast.sources.tables import require_columns

log = logging.getLogger(__name__)

OPTIONS = {
    "--vocabulary": (None, "path of the tokenizer's file"),
    "--tokens": (packing.SEQUENCE_TOKENS, "length of a sequence"),
    "--end-id": (END_ID, "id that ends each document"),
    "--shards": (sharding.DEFAULT_NUM_SHARDS, "number of shards"),
    "--seed": (sharding.SEED, "chooses the shuffle"),
    "--min-words": (quality.QualityRules.min_words, "shorter documents go"),
    "--min-margin": (
        language.MIN_MARGIN,
        "lead that a language needs over the runner-up",
    ),
    "--max-distance": (
        simhash.MAX_DISTANCE,
        "bits in which linked fingerprints may differ",
    ),
}


def _run_extract(pages: DataFrame, args: Namespace) -> None:
    """Replace the HTML of each page with its main text."""
    html_text.extract_main_text(pages).drop("html").write.parquet(args.output)


def _run_filter_quality(docs: DataFrame, args: Namespace) -> None:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    quality.filter_by_quality(
        docs, quality.QualityRules(min_words=args.min_words)
    ).write.parquet(args.output)


def _run_identify(docs: DataFrame, args: Namespace) -> None:
    """Train a language classifier on the labelled documents and predict the language of every document."""
    language.identify_languages(
        docs, language.fit_language_model(docs), args.min_margin
    ).write.parquet(args.output)


def _run_deduplicate(docs: DataFrame, args: Namespace) -> None:
    """Drop exact and near duplicates, keeping one document per cluster."""
    simhash.drop_near_duplicates(docs, max_distance=args.max_distance).write.parquet(
        args.output
    )


def _run_fingerprint(docs: DataFrame, args: Namespace) -> None:
    """Replace each text with its Merkle tree."""
    merkle.fingerprint_documents(docs).drop("text").write.parquet(args.output)


def _run_count(docs: DataFrame, args: Namespace) -> None:
    """Replace each text with its token count, using a SentencePiece vocabulary."""
    model = token_counts.UnigramModel.from_sentencepiece(args.vocabulary)
    token_counts.count_tokens(docs, model).drop("text").write.parquet(args.output)


def _run_encode(docs: DataFrame, args: Namespace) -> None:
    """Replace each text with its byte-level BPE token ids."""
    bpe.encode_documents(docs, bpe.ByteBpe(args.vocabulary)).drop("text").write.parquet(
        args.output
    )


def _run_decode(encoded_docs: DataFrame, args: Namespace) -> None:
    """Replace byte-level BPE token ids with the decoded text."""
    bpe.decode_documents(encoded_docs, bpe.ByteBpe(args.vocabulary)).drop(
        "ids"
    ).write.parquet(args.output)


def _run_pack(docs: DataFrame, args: Namespace) -> None:
    """Pack documents into training sequences."""
    packed_chunks = packing.pack_documents(
        docs, args.vocabulary, args.tokens, args.end_id
    )
    packing.assemble_sequences(packed_chunks).write.parquet(args.output)


def _run_shard(docs: DataFrame, args: Namespace) -> None:
    """Shuffle documents into shards and write one directory per shard."""
    sharding.write_shards(
        sharding.assign_shards(docs, args.shards, args.seed), args.output
    )


def _run_write_tokens(docs: DataFrame, args: Namespace) -> None:
    """Write documents as Arrow files of fixed-length token sequences."""
    write_token_files(docs, args.output, args.vocabulary, args.tokens, args.end_id)


# Maps each command to its handler, required input columns and options.
COMMANDS = {
    "extract": (_run_extract, "html", ""),
    "filter-quality": (_run_filter_quality, "doc_id text lang source", "--min-words"),
    "identify": (_run_identify, "text lang", "--min-margin"),
    "deduplicate": (_run_deduplicate, "doc_id text", "--max-distance"),
    "fingerprint": (_run_fingerprint, "text", ""),
    "count": (_run_count, "text", "--vocabulary"),
    "encode": (_run_encode, "text", "--vocabulary"),
    "decode": (_run_decode, "ids", "--vocabulary"),
    "pack": (_run_pack, "doc_id text", "--vocabulary --tokens --end-id"),
    "shard": (_run_shard, "doc_id text", "--shards --seed"),
    "write-tokens": (
        _run_write_tokens,
        "doc_id text",
        "--vocabulary --tokens --end-id",
    ),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = ArgumentParser(
        prog="python -m tillcast.llm",
        description="Prepare text for language-model training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, columns, options) in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler, columns=columns.split())
        command.add_argument("input", help=f"Parquet table with the columns {columns}")
        command.add_argument("output", help="new folder for the result")
        for flag in options.split():
            default, help_text = OPTIONS[flag]
            if default is None:
                command.add_argument(flag, required=True, help=help_text)
            else:
                command.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"{help_text}; default {default}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    input_df = build_session().read.parquet(args.input)
    try:
        require_columns(input_df, args.columns, args.input)
        args.handler(input_df, args)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0
