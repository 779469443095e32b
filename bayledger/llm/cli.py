"""``python -m bayledger.llm``: run one operator from a Parquet table to a new folder."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from bayledger.llm import (
    exact_copies,
    mixing,
    near_copies,
    packing,
    pseudonyms,
    quality,
    sharding,
)
from bayledger.llm.repeated_lines import PASSAGE_WORDS, remove_repeated_units
from bayledger.llm.repeated_passages import PASSAGE_BYTES, remove_repeated_passages
from bayledger.llm.shingles import Similarity
from bayledger.llm.text_units import UNIT_DELIMITERS
from bayledger.llm.warc import WebArchive
from bayledger.session import build_session
from bayledger.sources.scratch import temporary_tables

# A command returns the table to write, or nothing if it has written its own files. Its docstring is its help text.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def pseudonymize(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace personal data by keyed pseudonyms, or undo that."""
    rewrite = pseudonyms.restore if args.restore else pseudonyms.pseudonymize
    return rewrite(docs, args.key_file.read_text(encoding="utf-8").strip())


def judge(docs: DataFrame, args: Namespace) -> DataFrame:
    """Label lines as content or boilerplate, and tell which documents to keep."""
    model = (
        quality.fit_line_model(docs, docs.sparkSession.read.parquet(args.labels))
        if args.labels
        else quality.PRIOR
    )
    return quality.score_quality(docs, model)


def drop_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of identical texts, or with --percent of similar ones."""
    if args.percent is None:
        return exact_copies.drop_exact_duplicates(docs)
    return near_copies.drop_near_duplicates(docs, Similarity(args.percent))


def cut_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove lines or paragraphs, and long passages inside them, that stood earlier in the corpus."""
    return remove_repeated_units(docs, args.unit, passage_words=args.passage_words)


def cut_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove every long string of bytes that occurs twice."""
    return remove_repeated_passages(docs, args.length)


def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Give every document its place in a stream that has the sources' target weights."""
    return mixing.mix_sources(
        docs, args.weights or mixing.temperature_weights(docs), seed=args.seed
    )


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces = packing.tokenize_and_split(docs, args.tokenizer, args.tokens, args.end_id)
    return packing.assemble_sequences(packing.pack_pieces(pieces, args.tokens))


def shard(docs: DataFrame, args: Namespace) -> None:
    """Write the documents as shuffled shards of nearly equal size."""
    sharding.write_shards(docs, args.shards, args.out)


def archive(pages: DataFrame, args: Namespace) -> None:
    """Write web pages as WARC files with a capture index."""
    WebArchive(pages.sparkSession, args.out).write(pages)


def fetch(urls: DataFrame, args: Namespace) -> DataFrame:
    """Read the records of a table of URLs from a web archive."""
    source = WebArchive(urls.sparkSession, args.archive)
    return source.with_payloads(source.records(source.captures(urls, args.prefixes)))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m bayledger.llm",
        description="Prepare a text corpus for training.",
    )
    subcommands = parser.add_subparsers(required=True)

    def add(run: Command) -> ArgumentParser:
        command = subcommands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.add_argument("table", help="Parquet table to read")
        command.add_argument("out", help="new folder to write")
        command.set_defaults(run=run)
        return command

    command = add(pseudonymize)
    command.add_argument(
        "--key-file", type=Path, required=True, help="file that holds the secret key"
    )
    command.add_argument(
        "--restore", action="store_true", help="turn pseudonyms back into their values"
    )
    add(judge).add_argument(
        "--labels", help="Parquet table of doc_id and quality to train on"
    )
    add(drop_copies).add_argument(
        "--percent", type=int, help="least Jaccard similarity of five-word shingles"
    )
    command = add(cut_lines)
    command.add_argument("--unit", choices=UNIT_DELIMITERS, default="line")
    command.add_argument(
        "--passage-words",
        type=int,
        default=PASSAGE_WORDS,
        help="shortest passage; 0 for none",
    )
    add(cut_passages).add_argument(
        "--length", type=int, default=PASSAGE_BYTES, help="bytes, a multiple of 8"
    )
    command = add(mix)
    command.add_argument(
        "--weights",
        type=json.loads,
        help='whole numbers by source, such as {"web": 7, "books": 3}',
    )
    command.add_argument("--seed", type=int, default=0)
    command = add(pack)
    command.add_argument(
        "--tokenizer", required=True, help="JSON file of the tokenizers library"
    )
    command.add_argument(
        "--tokens",
        type=int,
        default=packing.SEQUENCE_TOKENS,
        help="capacity of a sequence",
    )
    command.add_argument(
        "--end-id", type=int, default=0, help="token id that closes each document"
    )
    add(shard).add_argument("--shards", type=int, required=True)
    add(archive)
    command = add(fetch)
    command.add_argument(
        "--archive", required=True, help="folder that the archive command wrote"
    )
    command.add_argument(
        "--prefixes", action="store_true", help="also fetch everything below each URL"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    spark = build_session()
    with temporary_tables(spark):
        result = args.run(spark.read.parquet(args.table), args)
        if result is not None:
            result.write.parquet(args.out)
