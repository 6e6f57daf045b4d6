"""Tests for the stopping criterion of betweenness sampling, using synthetic graphs."""

import logging
import random

import numpy as np
import pyarrow as pa
import pytest
from tests import brute_force
from tests.building import make_edge_case_lists


def top_k_score_ratio(estimates, exact, k):
    top_users = sorted(estimates, key=lambda user: (-estimates[user], user))[:k]
    return sum(exact[user] for user in top_users) / sum(sorted(exact.values())[-k:])


def test_sparse_betweenness_matches_naive_betweenness():
    graph = brute_force.build_friendship_graph(make_edge_case_lists(1, users=150))
    assert brute_force.sparse_betweenness(graph) == pytest.approx(
        brute_force.betweenness(graph), rel=1e-4
    )
