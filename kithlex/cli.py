"""Command-line interface. Run with ``python -m kithlex <command> ...`` or through ``spark-submit``."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from kithlex.jobs import (
    adjacency,
    erasure,
    recommendations,
    search,
    stored_counts,
    stored_graph,
    word_counts,
)
from kithlex.operators.friends.history import features_as_of
from kithlex.operators.friends.matching import introduce
from kithlex.operators.friends.recommend import DEFAULT_K
from kithlex.plans.catalog import REPORTS
from kithlex.sources.id_index import write_index
from kithlex.sources.tables import read_files, read_table, stream_files
from kithlex.sources.text import read_lines, read_numbered_lines
from kithlex.streaming import friends, words
from kithlex.streaming.runner import await_all

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_OPTIONS = {
    "--strict": {
        "action": "store_true",
        "help": "fail on a malformed line instead of quarantining it",
    },
    "-k": {
        "type": int,
        "default": DEFAULT_K,
        "help": "the length of each list (default: %(default)s)",
    },
    "--every": {
        "help": "keep running with this trigger interval, such as '1 minute'; by default, catch up and end"
    },
    "--recommendations": {
        "action": "store_true",
        "help": "keep recommendations current as well",
    },
    "user_ids": {"type": int, "nargs": "+"},
    "terms": {"nargs": "+"},
    "report": {"choices": sorted(REPORTS), "metavar": "report"},
}

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name, with the given arguments."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


@_register_command("input", "output")
def word_count(spark: SparkSession, args: Arguments) -> None:
    """Count the words between white space into sorted word<TAB>count lines."""
    word_counts.count_whitespace_words(spark, args.input, args.output)


@_register_command("input", "output")
def word_count_space(spark: SparkSession, args: Arguments) -> None:
    """Count the tokens between single spaces into (word,count) lines."""
    word_counts.count_space_tokens(spark, args.input, args.output)


@_register_command("input_root", "output_root")
def word_count_by_corpus(spark: SparkSession, args: Arguments) -> None:
    """Count each file or folder under the input root into an output folder of its own."""
    word_counts.count_each_corpus(spark, args.input_root, args.output_root)


@_register_command("input_root", "output")
def sum_counts(spark: SparkSession, args: Arguments) -> None:
    """Merge the count files of earlier runs, one folder for each, into one table."""
    word_counts.sum_count_files(spark, args.input_root, args.output)


@_register_command("input", "output")
def scan_text_lines(spark: SparkSession, args: Arguments) -> None:
    """Load text files into a table of lines, each with its file."""
    read_lines(spark, args.input).write.parquet(args.output)


@_register_command("lines", "store", "batch")
def index_files(spark: SparkSession, args: Arguments) -> None:
    """Add the files in a table of lines to a search index as a named batch, replacing those it has."""
    search.index_files(
        read_files(spark, args.lines, "text_lines"), args.store, args.batch
    )


@_register_command("files", "store", "batch")
def unindex_files(spark: SparkSession, args: Arguments) -> None:
    """Take a table of corpus and file names out of a search index, as a named batch."""
    search.remove_files(spark.read.parquet(args.files), args.store, args.batch)


@_register_command("store", "batch")
def compact_index(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a search index without the counts of replaced and removed files, as a named batch."""
    search.compact_index(spark, args.store, args.batch)


@_register_command("store", "output", "terms")
def search_files(spark: SparkSession, args: Arguments) -> None:
    """Write the indexed files that hold any of the words, ranked by relevance."""
    terms_df = spark.createDataFrame([(term,) for term in args.terms], "word string")
    search.search(terms_df, args.store).write.parquet(args.output)


@_register_command("input", "output", "-k", "--strict")
def recommend_friends(spark: SparkSession, args: Arguments) -> None:
    """From adjacency text, write each user's non-friends with the most mutual friends."""
    run = recommendations.recommend_from_text(
        spark, args.input, args.output, args.k, args.strict, indexed=True
    )
    print(f"{run.rejected_lines} malformed lines were quarantined", file=sys.stderr)
    if run.replaced_path:
        print(f"the earlier output is kept at {run.replaced_path}", file=sys.stderr)


@_register_command("results")
def index_results(spark: SparkSession, args: Arguments) -> None:
    """Index recommendation files that were written elsewhere or changed, so that a lookup opens few of them."""
    write_index(spark, args.results)


@_register_command("results", "user_ids")
def lookup_users(spark: SparkSession, args: Arguments) -> None:
    """Print the lines of the given users from recommendation files."""
    for user_id, recommended_ids in sorted(
        recommendations.look_up(spark, args.results, args.user_ids).collect()
    ):
        print(f"{user_id}\t{recommended_ids}")


@_register_command("results", "users", "output")
def lookup_table(spark: SparkSession, args: Arguments) -> None:
    """Write the recommendations of a table of users, picked out of recommendation files."""
    users_df = read_files(spark, args.users, "watched_users")
    recommendations.look_up_users(users_df, args.results).write.parquet(args.output)


@_register_command("lists", "output", "-k")
def match_introductions(spark: SparkSession, args: Arguments) -> None:
    """Pair users for introductions that both sides see, with a limit for each user."""
    introduce(read_files(spark, args.lists, "friend_lists"), args.k).write.parquet(
        args.output
    )


@_register_command("suggestions", "lists", "events", "output")
def suggestion_features(spark: SparkSession, args: Arguments) -> None:
    """Describe every shown suggestion by the friend graph as it stood at that moment."""
    paths = {
        "suggestion_log": args.suggestions,
        "friend_lists": args.lists,
        "friend_events": args.events,
    }
    features_as_of(
        *(read_files(spark, path, name) for name, path in paths.items())
    ).write.parquet(args.output)


@_register_command("input", "output", "--strict")
def load_adjacency(spark: SparkSession, args: Arguments) -> None:
    """Validate adjacency text and load it into a table of friend lists."""
    adjacency.load_graph(
        read_numbered_lines(spark, args.input), args.output, args.strict
    )


@_register_command("lists", "output")
def export_confirmed_adjacency(spark: SparkSession, args: Arguments) -> None:
    """Write the friendships that both sides list as adjacency text."""
    adjacency.export_mutual_friendships(
        read_files(spark, args.lists, "friend_lists"), args.output
    )


@_register_command("data_dir", "users", "output")
def erase_users(spark: SparkSession, args: Arguments) -> None:
    """Copy the friend lists, the event log and the suggestion log without any trace of a table of users."""
    tables = {
        name: read_table(spark, args.data_dir, name) for name in erasure.ID_COLUMNS
    }
    audit_df = erasure.erase_from_tables(
        tables, read_files(spark, args.users, "watched_users"), args.output
    )
    audit_df.write.parquet(f"{args.output}/account.parquet")


@_register_command("input", "store")
def create_counts(spark: SparkSession, args: Arguments) -> None:
    """Start a stored frequency table from text files."""
    stored_counts.create_counts(read_lines(spark, args.input), args.store)


@_register_command("messages", "store", "batch")
def merge_messages(spark: SparkSession, args: Arguments) -> None:
    """Merge a named batch of messages into a stored frequency table."""
    stored_counts.merge_messages(
        read_files(spark, args.messages, "text_feed"), args.store, args.batch
    )


@_register_command("lists", "store", "--recommendations")
def create_graph(spark: SparkSession, args: Arguments) -> None:
    """Start a stored friend graph from a table of friend lists."""
    stored_graph.create_graph(
        read_files(spark, args.lists, "friend_lists"), args.store, args.recommendations
    )


@_register_command("events", "store", "batch")
def merge_events(spark: SparkSession, args: Arguments) -> None:
    """Merge a named batch of adds and removes into a stored friend graph."""
    stored_graph.merge_events(
        read_files(spark, args.events, "friend_events"), args.store, args.batch
    )


@_register_command("messages", "store", "--every")
def stream_word_count(spark: SparkSession, args: Arguments) -> None:
    """Keep running word counts over arriving messages."""
    await_all(
        words.start_word_counts_query(
            stream_files(spark, args.messages, "text_feed"), args.store, args.every
        )
    )


@_register_command("messages", "store", "set_aside", "--every")
def stream_hourly_word_count(spark: SparkSession, args: Arguments) -> None:
    """Keep word counts per hour, setting late messages aside."""
    messages_df = stream_files(spark, args.messages, "text_feed")
    await_all(
        *words.start_hourly_counts_queries(
            messages_df, args.store, args.set_aside, args.every
        )
    )


@_register_command("messages", "store", "-k", "--every")
def stream_trending_words(spark: SparkSession, args: Arguments) -> None:
    """Keep the fastest growing words of each sliding window."""
    messages_df = stream_files(spark, args.messages, "text_feed")
    await_all(
        words.start_trending_words_query(messages_df, args.store, args.k, args.every)
    )


@_register_command("messages", "known_text", "store", "--every")
def stream_new_words(spark: SparkSession, args: Arguments) -> None:
    """Keep the words of arriving messages that the known text files never use."""
    messages_df = stream_files(spark, args.messages, "text_feed")
    await_all(
        words.start_new_words_query(
            messages_df, read_lines(spark, args.known_text), args.store, args.every
        )
    )


@_register_command("lists", "store", "-k", "--every")
def stream_recommend_friends(spark: SparkSession, args: Arguments) -> None:
    """Keep recommendations current while friend lists arrive."""
    friend_lists_df = stream_files(spark, args.lists, "friend_lists")
    await_all(
        friends.start_recommendations_query(
            friend_lists_df, args.store, args.k, args.every
        )
    )


@_register_command("events", "lists", "store", "--every")
def stream_friend_counts(spark: SparkSession, args: Arguments) -> None:
    """Keep friend counts current from arriving events."""
    events_df = stream_files(spark, args.events, "friend_events")
    friend_lists_df = read_files(spark, args.lists, "friend_lists")
    await_all(
        friends.start_friend_counts_query(
            events_df, friend_lists_df, args.store, args.every
        )
    )


@_register_command("events", "output", "--every")
def stream_confirmed_friendships(spark: SparkSession, args: Arguments) -> None:
    """Append each add that is returned within a day to a table."""
    events_df = stream_files(spark, args.events, "friend_events")
    await_all(friends.start_confirmations_query(events_df, args.output, args.every))


@_register_command("events", "store", "--every")
def stream_add_sessions(spark: SparkSession, args: Arguments) -> None:
    """Keep each user's sessions of friend adds."""
    events_df = stream_files(spark, args.events, "friend_events")
    await_all(friends.start_add_sessions_query(events_df, args.store, args.every))


@_register_command("report", "data_dir", "output")
def report(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made report over a folder of tables and write it as Parquet."""
    REPORTS[args.report](spark, args.data_dir).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kithlex", description="Word counts and friend recommendations."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Exits with status 2 on invalid arguments and status 1 if the job fails."""
    args = _build_parser().parse_args(argv)
    args.run(
        SparkSession.builder.appName(f"kithlex {args.command}").getOrCreate(), args
    )
