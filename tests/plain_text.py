"""Naive Python reference implementations of the text reports. Each public method produces the same-named report.

Python compares strings by code point, which matches UTF-8 byte order.
"""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, pairwise
from math import hypot, log, log2
from statistics import linear_regression

from tests.building import read_rows

HOUR = timedelta(hours=1)


def words(line):
    return re.findall(r"[^ \t\n\r\f]+", line or "")


def space_tokens(line):
    tokens = line.split(" ")
    while line and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def rank_top_k(scores, k=10):
    """Return ``(key, rank)`` for the ``k`` highest scores, breaking ties by ascending key."""
    return [
        (key, rank)
        for rank, key in enumerate(
            sorted(scores, key=lambda key: (-scores[key], key))[:k], 1
        )
    ]


def count_words_by_tokenizer(lines):
    whitespace_counts, space_counts = (
        Counter(token for line in lines for token in tokenize(line))
        for tokenize in (words, space_tokens)
    )
    return [
        (word, whitespace_counts[word], space_counts[word])
        for word in whitespace_counts | space_counts
    ]


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def bm25_ranking(counts_by_file, terms):
    files = {file: counts for file, counts in counts_by_file.items() if counts}
    avg_length = sum(counts.total() for counts in files.values()) / len(files)
    weights = defaultdict(list)
    for term in terms:
        matching_files = [file for file in files if term in files[file]]
        idf = log(
            1 + (len(files) - len(matching_files) + 0.5) / (len(matching_files) + 0.5)
        )
        for file in matching_files:
            term_freq = files[file][term]
            length = files[file].total()
            weights[file].append(
                idf
                * 2.2
                * term_freq
                / (term_freq + 1.2 * (0.25 + 0.75 * length / avg_length))
            )
    scores = {
        file: round(sum(term_weights), 9) for file, term_weights in weights.items()
    }
    return [
        (*file, len(weights[file]), sum(weights[file]), rank)
        for file, rank in rank_top_k(scores, len(scores))
    ]


class ReferenceTextReports:
    def __init__(self, data_dir):
        self._dir = data_dir
        self._lines = read_rows(data_dir, "text_lines")
        self._messages = set(read_rows(data_dir, "text_feed"))
        self._by_corpus = defaultdict(Counter)
        self._by_file = defaultdict(Counter)
        self._reading = defaultdict(list)
        for corpus, name, _, line in self._lines:
            for word in words(line):
                self._by_corpus[corpus][word] += 1
                self._by_file[corpus, name][word] += 1
        self._counts = sum(self._by_corpus.values(), Counter())
        for corpus, name, line_no, line in sorted(set(self._lines)):
            self._reading[corpus, name] += [
                (line_no, word_no, word) for word_no, word in enumerate(words(line), 1)
            ]

    def _listed(self, name):
        return {
            word
            for list_name, word in read_rows(self._dir, "word_lists")
            if list_name == name
        }

    def _sent_words(self):
        return [
            (word, sent_at, received_at, message_id)
            for message_id, _, line, sent_at, received_at in self._messages
            if sent_at
            for word in words(line)
        ]

    def token_positions(self):
        for file, tokens in self._reading.items():
            yield from (
                (*file, line_no, word_no, pos, word)
                for pos, (line_no, word_no, word) in enumerate(tokens, 1)
            )

    def ngram_counts(self):
        texts = [[word for *_, word in tokens] for tokens in self._reading.values()]
        ngrams = Counter(
            (" ".join(t[i : i + n]), n)
            for t in texts
            for n in (2, 3)
            for i in range(len(t) - n + 1)
        )
        return [(*ngram, count) for ngram, count in ngrams.items()]

    def inverted_index(self):
        for word in self._counts:
            files = [file for file, counts in self._by_file.items() if word in counts]
            for file in files:
                line_numbers = [
                    line_no
                    for line_no, _, token in self._reading[file]
                    if token == word
                ]
                yield word, *file, len(line_numbers), ",".join(
                    map(str, sorted(set(line_numbers)))
                ), len(files)

    def keyword_in_context(self):
        keywords = self._listed("watch")
        for file, tokens in self._reading.items():
            text = [word for *_, word in tokens]
            for i, occurrence in enumerate(tokens):
                if text[i] in keywords:
                    yield *file, *occurrence, " ".join(text[:i][-5:]), " ".join(
                        text[i + 1 :][:5]
                    )

    def tokenizer_disagreement(self):
        return [
            row
            for row in count_words_by_tokenizer(
                [row[3] for row in self._lines if row[3] is not None]
            )
            if row[1] != row[2]
        ]

    def word_count_documents(self):
        lines_by_source = defaultdict(list)
        for _, text, source in read_rows(self._dir, "documents"):
            lines_by_source[source] += map(
                bytes.decode, (text or "").encode().splitlines()
            )
        return [
            (source, *row)
            for source, lines in lines_by_source.items()
            for row in count_words_by_tokenizer(lines)
        ]

    def vocabulary_index(self):
        return [
            (word, word_id, self._counts[word])
            for word_id, word in enumerate(sorted(self._counts), 1)
        ]

    def word_frequency_ranks(self):
        ranked = rank_top_k(self._counts, None)
        for (word, rank), cumulative_count in zip(
            ranked, accumulate(self._counts[word] for word, _ in ranked)
        ):
            yield word, self._counts[
                word
            ], rank, cumulative_count / self._counts.total()

    def top_words_by_corpus(self):
        stop_words = self._listed("stop")
        for corpus, counts in self._by_corpus.items():
            for word, rank in rank_top_k(
                {word: counts[word] for word in counts.keys() - stop_words}
            ):
                yield corpus, word, counts[word], rank, counts[word] / counts.total()

    def corpus_profile(self):
        for corpus in {row[0] for row in self._lines}:
            rows, counts = [
                row for row in self._lines if row[0] == corpus
            ], self._by_corpus.get(corpus, Counter())
            zipf_points = [
                (log(rank), log(counts[word]))
                for word, rank in rank_top_k(counts, None)
            ]
            yield (
                corpus,
                len({row[1] for row in rows}),
                sum(row[3] is not None for row in rows),
                counts.total(),
                len(counts),
                list(counts.values()).count(1),
                sum(map(len, counts.elements())) / counts.total() if counts else None,
                (
                    linear_regression(*zip(*zipf_points)).slope
                    if len(zipf_points) > 1
                    else None
                ),
            )

    def collocations(self):
        bigrams = [
            bigram for *_, line in self._lines for bigram in pairwise(words(line))
        ]
        first_counts, second_counts = map(Counter, zip(*bigrams))
        for (first, second), count in Counter(bigrams).items():
            if (
                count >= 5
                and (
                    lift := count
                    * len(bigrams)
                    / (first_counts[first] * second_counts[second])
                )
                > 1
            ):
                yield first, second, count, log2(lift)

    def related_words(self):
        cooccurrences = defaultdict(Counter)
        for *_, line in self._lines:
            for (i, a), (j, b) in combinations(enumerate(words(line)), 2):
                if a != b and j - i <= 2:
                    cooccurrences[a][b] += 1
                    cooccurrences[b][a] += 1
        return [
            (word, other, counts[other], rank)
            for word, counts in cooccurrences.items()
            for other, rank in rank_top_k(counts)
        ]

    def file_keywords(self):
        doc_freq = Counter(word for counts in self._by_file.values() for word in counts)
        for file, counts in self._by_file.items():
            tfidf = {
                word: count * log(len(self._by_file) / doc_freq[word])
                for word, count in counts.items()
            }
            for word, rank in rank_top_k(
                {word: round(score, 9) for word, score in tfidf.items()}
            ):
                yield *file, word, counts[word], tfidf[word], rank

    def search_files(self):
        counts = {
            file: Counter(word for *_, word in tokens)
            for file, tokens in self._reading.items()
        }
        return bm25_ranking(counts, self._listed("watch"))

    def corpus_similarity(self):
        for (corpus_a, a), (corpus_b, b) in combinations(
            sorted(self._by_corpus.items()), 2
        ):
            cosine = (
                sum(a[word] * b[word] for word in a)
                / hypot(*a.values())
                / hypot(*b.values())
            )
            yield corpus_a, corpus_b, len(a & b), len(a & b) / len(a | b), cosine

    def classify_feed_corpus(self):
        for message_id, _, line, *_ in self._messages:
            in_vocab_words = [word for word in words(line) if word in self._counts]
            scores = {
                corpus: log(counts.total() / self._counts.total())
                + sum(
                    log((counts[word] + 1) / (counts.total() + len(self._counts)))
                    for word in in_vocab_words
                )
                for corpus, counts in self._by_corpus.items()
            }
            ((predicted_corpus, _),) = rank_top_k(
                {corpus: round(score, 6) for corpus, score in scores.items()}, 1
            )
            yield message_id, predicted_corpus, scores[predicted_corpus]

    def spelling_suggestions(self):
        for word, count in self._counts.items():
            candidates = {
                other: n
                for other, n in self._counts.items()
                if n > count and is_one_edit_apart(word, other)
            }
            yield from (
                (word, count, best, candidates[best], len(candidates))
                for best, _ in rank_top_k(candidates, 1)
            )

    def stream_hourly_word_count(self):
        on_time = [
            (sent_at, word)
            for word, sent_at, received_at, _ in self._sent_words()
            if received_at - sent_at <= HOUR
        ]
        counts = Counter(
            (sent_at.replace(minute=0, second=0, microsecond=0), word)
            for sent_at, word in on_time
        )
        return [(*key, count) for key, count in counts.items()]

    def stream_trending_words(self):
        word_events = self._sent_words()

        def count_words_in_window(start):
            return Counter(
                word
                for word, sent_at, *_ in word_events
                if start <= sent_at < start + 6 * HOUR
            )

        days = {
            sent_at.replace(hour=0, minute=0, second=0, microsecond=0)
            for _, sent_at, *_ in word_events
        }
        for start in {day + hours * HOUR for day in days for hours in range(-3, 24, 3)}:
            curr, prev = count_words_in_window(start), count_words_in_window(
                start - 6 * HOUR
            )
            growth = {
                word: count / (prev[word] + 1)
                for word, count in curr.items()
                if count >= 3
            }
            yield from (
                (start, word, curr[word], prev[word], growth[word], rank)
                for word, rank in rank_top_k(growth)
            )

    def stream_new_words(self):
        occurrences = defaultdict(list)
        for word, sent_at, _, message_id in self._sent_words():
            occurrences[word].append((sent_at, message_id))
        return [
            (word, len(events), *min(events))
            for word, events in occurrences.items()
            if word not in self._counts
        ]
