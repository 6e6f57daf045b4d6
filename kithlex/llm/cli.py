"""Command-line interface for the file-based corpus jobs: ``python -m kithlex.llm <command> INPUT OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import inline

from kithlex.llm.chat import format_conversations
from kithlex.llm.decontamination import drop_contaminated, find_short_items
from kithlex.llm.infilling import UNITS, Infilling, fill_in_middle
from kithlex.llm.language import fit_languages, identify_languages
from kithlex.llm.neighbours import nearest_neighbours
from kithlex.llm.packing import SEQUENCE_LENGTH, pack_documents
from kithlex.llm.personal_data import fit_tagger, redact_personal_data
from kithlex.llm.personal_examples import default_examples
from kithlex.llm.quality import fit_quality, filter_by_quality
from kithlex.llm.repeats import remove_repeats
from kithlex.llm.secret_scan import find_secrets, fit_randomness, samples_from_corpus
from kithlex.llm.simhash import drop_near_duplicates
from kithlex.llm.suffix_trees import RepeatRule
from kithlex.llm.warc import build_derivatives, read_warc, stream_warc, write_warc
from kithlex.llm.whitening import Whitening, fit_whitening, whiten

Arguments = argparse.Namespace

WHITENING_MODEL_PATH = "_model/components"


def derive_warc(spark: SparkSession, args: Arguments) -> None:
    """From WARC files, write WARC files of metadata records and of plain-text records."""
    reader = stream_warc if args.stream else read_warc
    write_warc(
        build_derivatives(reader(spark, args.input)),
        args.output,
        rename=not args.keep_names,
    )


def format_chats(spark: SparkSession, args: Arguments) -> None:
    """From a table of chat events, write the rendered conversations with their loss masks."""
    format_conversations(spark.read.parquet(args.input)).write.parquet(args.output)


def filter_quality(spark: SparkSession, args: Arguments) -> None:
    """Copy a table of documents without those whose nearest labelled neighbours are mostly bad."""
    documents = spark.read.parquet(args.input)
    filter_by_quality(
        documents, fit_quality(documents, spark.read.parquet(args.labels))
    ).write.parquet(args.output)


def label_languages(spark: SparkSession, args: Arguments) -> None:
    """Copy a table of documents with a predicted language for each, learned from those that have a lang."""
    documents = spark.read.parquet(args.input)
    identify_languages(documents, fit_languages(documents)).write.parquet(args.output)


def deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Copy a table of documents with one row for each group of near duplicates."""
    drop_near_duplicates(spark.read.parquet(args.input)).write.parquet(args.output)


def decontaminate(spark: SparkSession, args: Arguments) -> None:
    """Copy a table of documents without those that contain a benchmark item, and list the items too short to tell."""
    benchmark = spark.read.parquet(args.benchmark)
    drop_contaminated(spark.read.parquet(args.input), benchmark).write.parquet(
        args.output
    )
    find_short_items(benchmark).write.parquet(f"{args.output}/_unspecific/items")


def scan_secrets(spark: SparkSession, args: Arguments) -> None:
    """From a table of documents, write the kind and the place of each secret, but not the secret itself."""
    documents = spark.read.parquet(args.input)
    samples = (
        spark.read.parquet(args.samples)
        if args.samples
        else samples_from_corpus(documents)
    )
    find_secrets(documents, fit_randomness(samples)).select(
        "doc_id", inline("spans")
    ).write.parquet(args.output)


def redact(spark: SparkSession, args: Arguments) -> None:
    """Copy a table of documents with placeholders for personal data."""
    redact_personal_data(
        spark.read.parquet(args.input), fit_tagger(default_examples(spark))
    ).write.parquet(args.output)


def pack(spark: SparkSession, args: Arguments) -> None:
    """From a table of documents, write packed sequences of token ids."""
    pack_documents(
        spark.read.parquet(args.input), args.length, args.tokenizer
    ).write.parquet(args.output)


def search_neighbours(spark: SparkSession, args: Arguments) -> None:
    """From a table of vectors, write those with the largest inner products for each query."""
    vectors = spark.read.parquet(args.input)
    queries = spark.read.parquet(args.queries)
    nearest_neighbours(vectors, queries, args.k).write.parquet(args.output)


def cut_repeats(spark: SparkSession, args: Arguments) -> None:
    """Copy a table of documents without the passages that a document with a smaller id has too."""
    config = RepeatRule(args.words, anchor_words=max(args.words // 3, 1))
    remove_repeats(spark.read.parquet(args.input), config).write.parquet(args.output)


def whiten_embeddings(spark: SparkSession, args: Arguments) -> None:
    """Copy a table of vectors with their leading principal coordinates, each of variance one, and keep the model."""
    vectors = spark.read.parquet(args.input)
    model = fit_whitening(vectors, args.components)
    whiten(vectors, model).write.parquet(args.output)
    model.save(spark, f"{args.output}/{WHITENING_MODEL_PATH}")


def whiten_more(spark: SparkSession, args: Arguments) -> None:
    """Copy a table of later vectors or queries with their coordinates in the space of an earlier whitening."""
    model = Whitening.load(spark, f"{args.like}/{WHITENING_MODEL_PATH}")
    whiten(spark.read.parquet(args.input), model).write.parquet(args.output)


def infill(spark: SparkSession, args: Arguments) -> None:
    """Copy a table of documents with a version of each text whose middle is moved to the end."""
    config = Infilling(args.unit, args.rate, seed=args.seed)
    fill_in_middle(spark.read.parquet(args.input), config).write.parquet(args.output)


# Job-specific options, in addition to the shared input and output arguments. Job docstrings are used as --help text.
_JOBS = {
    derive_warc: {
        "--stream": {
            "action": "store_true",
            "help": "read *.gz files of any size without holding them",
        },
        "--keep-names": {
            "action": "store_true",
            "help": "do not rename the written files to *.warc.gz",
        },
    },
    format_chats: {},
    filter_quality: {
        "--labels": {
            "required": True,
            "help": "a table of doc_id and label, 1 for good and 0 for bad",
        }
    },
    label_languages: {},
    deduplicate: {},
    decontaminate: {
        "--benchmark": {"required": True, "help": "a table of item_id and text"}
    },
    scan_secrets: {
        "--samples": {
            "help": "a table of token and is_random; by default it is made from the documents"
        }
    },
    redact: {},
    pack: {
        "--length": {
            "type": int,
            "default": SEQUENCE_LENGTH,
            "help": "the most ids in a sequence",
        },
        "--tokenizer": {
            "help": "a tokenizers file; by default the one in TOKENIZER_DIR"
        },
    },
    search_neighbours: {
        "--queries": {
            "required": True,
            "help": "a table of vec_id and embedding, like the input",
        },
        "-k": {
            "type": int,
            "default": 20,
            "help": "how many neighbours each query gets",
        },
    },
    cut_repeats: {
        "--words": {
            "type": int,
            "default": RepeatRule.window_words,
            "help": "the shortest passage to cut",
        }
    },
    whiten_embeddings: {
        "--components": {
            "type": int,
            "required": True,
            "help": "how many coordinates to keep",
        }
    },
    whiten_more: {
        "--like": {"required": True, "help": "the output of whiten-embeddings"}
    },
    infill: {
        "--unit": {
            "choices": list(UNITS),
            "default": Infilling.unit,
            "help": "what the cuts fall between",
        },
        "--rate": {
            "type": int,
            "default": Infilling.rate,
            "help": "the percentage of documents to transform",
        },
        "--seed": {
            "type": int,
            "default": Infilling.seed,
            "help": "another seed gives other cuts",
        },
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. The output path must not already exist."""
    parser = argparse.ArgumentParser(
        prog="kithlex.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job, options in _JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        subparser.add_argument("input")
        subparser.add_argument("output")
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)
    args.run(
        SparkSession.builder.appName(f"kithlex {args.command}").getOrCreate(), args
    )
