"""Naive Python reference implementations of the friend reports. Each public method produces the same-named report."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, permutations
from math import log

from tests import brute_force
from tests.building import read_rows
from tests.plain_text import rank_top_k


def join_ids(ids):
    return ",".join(map(str, ids))


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def fields(text, separator):
    parts = text.split(separator)
    while parts and not parts[-1]:
        parts.pop()
    return parts


def is_id(text):
    return re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63


def classify_line(line):
    """Return ``(reason, status)`` for an adjacency line."""
    if line is None:
        return "null_line", "malformed"
    if not (parts := fields(line, "\t")):
        return "blank", "malformed"
    if not is_id(parts[0]):
        return "bad_owner", "malformed"
    if len(parts) > 2:
        return "extra_fields", "skipped"
    if not (entries := fields("".join(parts[1:]), ",")):
        return "no_friends", "skipped"
    return (
        ("ok", "accepted") if all(map(is_id, entries)) else ("bad_entry", "malformed")
    )


class ReferenceFriendReports:
    def __init__(self, data_dir):
        self._dir = data_dir
        rows = read_rows(data_dir, "friend_lists")
        self._graph = brute_force.build_friendship_graph(rows)
        self._candidates = brute_force.candidate_counts(rows)
        self._lists = [(owner, set(friends or []) - {None}) for owner, friends in rows]
        self._owners = {owner for owner, _ in rows}
        self._edges = Counter(
            (owner, friend) for owner, ids in self._lists for friend in ids
        )
        self._times_listed = Counter(friend for _, friend in self._edges.elements())
        self._top = defaultdict(
            list,
            {
                user: [c for c, _ in rank_top_k(counts)]
                for user, counts in self._candidates.items()
            },
        )
        self._log = read_rows(data_dir, "suggestion_log")
        self._suggested = {
            (user, candidate)
            for _, user, candidate, *_ in self._log
            if user != candidate
        }
        self._watched = {user for (user,) in read_rows(data_dir, "watched_users")} - {
            None
        }
        self._events = sorted(
            (event_time, event_id, user, friend, event_type)
            for event_id, user, friend, event_type, event_time, _ in set(
                read_rows(data_dir, "friend_events")
            )
            if friend is not None and event_type in ("add", "remove")
        )
        self._adds = [
            event[:4]
            for event in self._events
            if event[4] == "add" and event[2] != event[3]
        ]

    def _friends(self, user):
        return {friend for owner, friend in self._edges if owner == user}

    def _shared(self, *users):
        return [(owner, ids) for owner, ids in self._lists if ids.issuperset(users)]

    def _top_by(self, score_fn):
        for user, counts in self._candidates.items():
            for candidate, rank in rank_top_k(
                {candidate: round(score_fn(user, candidate), 9) for candidate in counts}
            ):
                yield user, candidate, counts[candidate], score_fn(
                    user, candidate
                ), rank

    def recommendation_run_report(self):
        line_numbers = defaultdict(list)
        for file_name, line_no, line in read_rows(self._dir, "adjacency_text"):
            line_numbers[file_name, *classify_line(line)].append(line_no)
        return [
            (*key, len(numbers), min(numbers)) for key, numbers in line_numbers.items()
        ]

    def audit_friend_lists(self):
        issues = Counter({(owner, "extra_row"): -1 for owner in self._owners})
        for owner, friends in read_rows(self._dir, "friend_lists"):
            non_null_ids = [friend for friend in friends or [] if friend is not None]
            issues[owner, "extra_row"] += 1
            issues[owner, "null_list"] += friends is None
            issues[owner, "null_entry"] += (friends or []).count(None)
            issues[owner, "repeated_entry"] += len(non_null_ids) - len(
                set(non_null_ids)
            )
            issues[owner, "self_entry"] += owner in non_null_ids
        for owner, friend in self._edges:
            issues[
                owner, "one_way" if friend in self._owners else "unknown_friend"
            ] += not self._edges[friend, owner]
        return [(*key, count) for key, count in issues.items() if count]

    def direct_edges(self):
        return [
            (*edge, count, edge[::-1] in self._edges)
            for edge, count in self._edges.items()
        ]

    def degree_distribution(self):
        lists = Counter(len(ids) for _, ids in self._lists)
        pairs = Counter(
            {degree: count * degree * (degree - 1) for degree, count in lists.items()}
        )
        for degree in lists:
            shares = (
                sum(n for d, n in counts.items() if d >= degree) / counts.total()
                for counts in (lists, pairs)
            )
            yield degree, lists[degree], pairs[degree], *shares

    def graph_snapshot_diff(self):
        old_edges = set()
        for *_, line in read_rows(self._dir, "adjacency_text"):
            if classify_line(line)[0] == "ok":
                owner, entries = fields(line, "\t")
                old_edges |= {
                    (int(owner), int(entry)) for entry in fields(entries, ",")
                }
        return [
            (*edge, "removed" if edge in old_edges else "added")
            for edge in old_edges ^ set(self._edges)
        ]

    def friendship_history(self):
        history = defaultdict(list, {edge: [[None, None]] for edge in self._edges})
        for event_time, _, user, friend, event_type in self._events:
            periods = history[user, friend]
            is_open = periods and periods[-1][1] is None
            if event_type == "add" and not is_open:
                periods.append([event_time, None])
            elif event_type == "remove" and is_open:
                periods[-1][1] = event_time
        return [
            (*edge, i, *period)
            for edge, periods in history.items()
            for i, period in enumerate(periods, 1)
        ]

    def erase_users(self):
        for table in ("friend_lists", "friend_events", "suggestion_log"):
            before, after = Counter(), Counter()
            for row in read_rows(self._dir, table):
                key_ids, friend_ids = (
                    ({row[0]}, row[1] or [])
                    if table == "friend_lists"
                    else (set(row[1:3]), [])
                )
                before.update(referenced_ids := key_ids.union(friend_ids) - {None})
                after.update(
                    [] if key_ids & self._watched else referenced_ids - self._watched
                )
            yield from (
                (table, user, user in self._watched, count, after[user])
                for user, count in before.items()
            )

    def user_triangles(self):
        for user, friends in self._graph.items():
            closed = [b in self._graph[a] for a, b in combinations(friends, 2)]
            yield user, len(friends), sum(closed), safe_divide(sum(closed), len(closed))

    def tie_strength(self):
        for (a, ids_a), (b, ids_b) in combinations(sorted(self._graph.items()), 2):
            if b in ids_a:
                yield a, b, len(ids_a & ids_b), safe_divide(
                    len(ids_a & ids_b), len((ids_a | ids_b) - {a, b})
                )

    def approx_similar_users(self):
        friend_sets = [
            (user, self._friends(user))
            for user in sorted(self._owners)
            if len(self._friends(user)) >= 5
        ]
        for (a, ids_a), (b, ids_b) in combinations(friend_sets, 2):
            if 2 * len(ids_a & ids_b) >= len(ids_a | ids_b):
                yield a, b, len(ids_a & ids_b), len(ids_a & ids_b) / len(ids_a | ids_b)

    def mutual_friend_counts(self):
        counts = Counter(
            pair for _, ids in self._lists for pair in permutations(ids, 2)
        )
        return [(*pair, count, pair in self._edges) for pair, count in counts.items()]

    def shared_friend_pairs(self):
        return [
            (*pair, owner)
            for pair in self._suggested
            for owner, _ in self._shared(*pair)
        ]

    def exclude_existing_friends(self):
        return [
            (*pair, len(self._shared(*pair)))
            for pair in self._suggested - set(self._edges)
            if self._shared(*pair)
        ]

    def rank_candidates(self):
        for user, counts in self._candidates.items():
            shown = {
                candidate: count
                for candidate, count in counts.items()
                if (user, candidate) in self._suggested
            }
            yield from (
                (user, candidate, shown[candidate], rank)
                for candidate, rank in rank_top_k(shown, None)
            )

    def mutual_friends_for_pairs(self):
        for pair in self._suggested:
            owners = [owner for owner, _ in self._shared(*pair)]
            yield *pair, len(owners), join_ids(sorted(set(owners)))

    def users_without_candidates(self):
        for user in self._graph.keys() - self._candidates.keys():
            max_len = max((len(ids) for _, ids in self._shared(user)), default=0)
            yield user, len(self._friends(user) - {user}), {
                0: "unlisted",
                1: "listed_alone",
            }.get(max_len, "knows_all")

    def recommend_watched_users(self):
        for user in self._watched:
            yield user, join_ids(self._top[user]), len(
                self._candidates.get(user, ())
            ), user in self._graph

    def recommend_jaccard(self):
        return self._top_by(
            lambda a, b: len(self._shared(a, b))
            / sum(a in ids or b in ids for _, ids in self._lists)
        )

    def recommend_adamic_adar(self):
        return self._top_by(
            lambda a, b: sum(1 / log(len(ids)) for _, ids in self._shared(a, b))
        )

    def recommend_with_fallback(self):
        for owner in self._owners:
            counts, excluded = self._candidates.get(owner, Counter()), self._friends(
                owner
            ) | {owner}
            popular = [
                user
                for user, _ in rank_top_k(self._times_listed, None)
                if user not in excluded.union(counts)
            ]
            for rank, candidate in enumerate((self._top[owner] + popular)[:10], 1):
                yield owner, candidate, rank, counts[candidate], (
                    "mutual" if counts[candidate] else "popular"
                )

    def recommend_without_dismissed(self):
        dismissed = {row[1:3] for row in self._log if row[4] == "dismissed"}
        for user, counts in self._candidates.items():
            eligible = {
                candidate: count
                for candidate, count in counts.items()
                if (user, candidate) not in dismissed
            }
            yield from (
                (user, candidate, counts[candidate], rank)
                for candidate, rank in rank_top_k(eligible)
            )

    def recommendation_exposure(self):
        for user in self._graph:
            viewers = {viewer for viewer in self._graph if user in self._top[viewer]}
            top1_count = sum(self._top[viewer][0] == user for viewer in viewers)
            yield user, self._times_listed[user], len(viewers), top1_count, len(
                viewers.intersection(self._top[user])
            )

    def recommendation_backtest(self):
        new_edges = {add[2:] for add in self._adds} - set(self._edges)
        users = {user for user, _ in new_edges}
        for k in range(1, 11):
            shown = {
                (user, candidate) for user in users for candidate in self._top[user][:k]
            }
            hits = len(shown & new_edges)
            users_with_hits = len({user for user, _ in shown & new_edges})
            yield k, len(shown), hits, safe_divide(hits, len(shown)), safe_divide(
                hits, len(new_edges)
            ), safe_divide(users_with_hits, len(users))

    def closure_rate_by_mutual_count(self):
        added_edges = {add[2:] for add in self._adds}
        outcomes = defaultdict(list)
        for user, counts in self._candidates.items():
            for candidate, count in counts.items():
                outcomes[count].append((user, candidate) in added_edges)
        return [
            (count, len(closed), sum(closed), sum(closed) / len(closed))
            for count, closed in outcomes.items()
        ]

    def attribute_friend_adds(self):
        for added_at, event_id, *pair in self._adds:
            prior = sorted(
                (shown_at, suggestion_id)
                for suggestion_id, *shown_pair, shown_at, _ in self._log
                if shown_pair == pair and shown_at <= added_at
            )
            last_touch = (
                (prior[-1][1], (added_at - prior[-1][0]) // timedelta(seconds=1))
                if prior
                else (None, None)
            )
            yield event_id, *pair, *last_touch, len(prior)

    def suggestion_features_as_of(self):
        for suggestion_id, user, candidate, shown_at, _ in self._log:
            edges = set(self._edges)
            for event_time, _, owner, friend, event_type in self._events:
                if event_time < shown_at:
                    (edges.add if event_type == "add" else edges.discard)(
                        (owner, friend)
                    )
            user_in_neighbors, candidate_in_neighbors = (
                {src for src, dst in edges if dst == node} for node in (user, candidate)
            )
            mutual_count = (
                len(user_in_neighbors & candidate_in_neighbors)
                if user != candidate
                else None
            )
            friend_count = sum(owner == user for owner, _ in edges)
            yield suggestion_id, user, candidate, friend_count, len(
                candidate_in_neighbors
            ), mutual_count, (user, candidate) in edges

    def stream_recommend_friends(self):
        users = {owner for owner, _ in self._edges}.union(
            *(ids for _, ids in self._lists if len(ids) > 1)
        )
        return [(user, join_ids(self._top[user])) for user in users]

    def stream_friend_counts(self):
        for user in {event[2] for event in self._events}:
            user_events = [event for event in self._events if event[2] == user]
            friends = self._friends(user)
            for *_, friend, event_type in user_events:
                (friends.add if event_type == "add" else friends.discard)(friend)
            yield user, len(friends), len(friends) - len(
                self._friends(user)
            ), user_events[-1][0]

    def stream_confirmed_friendships(self):
        for request, reply in combinations(self._adds, 2):
            if request[2:] == reply[2:][::-1] and reply[0] - request[0] <= timedelta(
                hours=24
            ):
                yield request[1], reply[1], *request[2:], request[0], reply[0]

    def stream_add_sessions(self):
        sessions = defaultdict(list)
        for event_time, _, user, friend, event_type in self._events:
            if event_type == "add":
                if not sessions[user] or event_time - sessions[user][-1][-1][
                    0
                ] > timedelta(minutes=30):
                    sessions[user].append([])
                sessions[user][-1].append((event_time, friend))
        for user, user_sessions in sessions.items():
            yield from (
                (user, s[0][0], s[-1][0], len(s), len({friend for _, friend in s}))
                for s in user_sessions
            )
