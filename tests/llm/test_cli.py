"""End-to-end tests for the CLI commands. The texts, email address and password are synthetic."""

from pathlib import Path

from kithlex.llm.cli import main
from kithlex.llm.tokens import default_tokenizer_path, pack_ids, text_encoder
from tests.building import write_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_by_id, generate_prose, table
from tests.llm.test_chat import EVENTS_SCHEMA


def test_deduplicates_redacts_and_packs_documents(spark, tmp_path):
    write_rows(
        tmp_path / "0",
        DOCUMENTS_SCHEMA,
        [(2, "write to a@b.cd"), (1, "Write to a@b.cd")],
    )
    for step, command in enumerate(["deduplicate", "redact", "pack"]):
        main([command, f"{tmp_path}/{step}", f"{tmp_path}/{step + 1}"])
    (expected,) = text_encoder(
        Path(default_tokenizer_path()).read_text(encoding="utf-8")
    )(["Write to [EMAIL]"])
    assert spark.read.parquet(f"{tmp_path}/3").select("doc_ids", "ids").collect() == [
        ([1], expected + pack_ids([0]))
    ]


def test_formats_chats(spark, tmp_path):
    write_rows(tmp_path / "in", EVENTS_SCHEMA, [(1, 0, 0, "message", "user", "Hi")])
    main(["format-chats", f"{tmp_path}/in", f"{tmp_path}/out"])
    assert (
        spark.read.parquet(f"{tmp_path}/out").first().formatted
        == "<|im_start|>user\nHi<|im_end|>\n"
    )


def test_drops_low_quality_and_contaminated_documents(spark, tmp_path):
    item = generate_prose(100, 30)
    texts = [
        (
            generate_prose(seed, 200, "zz9 qx7 0k0 x1")
            if seed % 2
            else generate_prose(seed, 200)
        )
        for seed in range(40)
    ]
    write_rows(
        tmp_path / "raw",
        DOCUMENTS_SCHEMA,
        [*enumerate(texts), (40, f"{generate_prose(40, 150)} {item}")],
    )
    write_rows(
        tmp_path / "labels",
        "doc_id bigint, label bigint",
        [(doc_id, 1 - doc_id % 2) for doc_id in range(30)],
    )
    write_rows(tmp_path / "items", "item_id bigint, text string", [(1, item)])
    main(
        [
            "filter-quality",
            f"{tmp_path}/raw",
            f"{tmp_path}/good",
            "--labels",
            f"{tmp_path}/labels",
        ]
    )
    main(
        [
            "decontaminate",
            f"{tmp_path}/good",
            f"{tmp_path}/clean",
            "--benchmark",
            f"{tmp_path}/items",
        ]
    )
    assert sorted(
        collect_by_id(spark.read.parquet(f"{tmp_path}/good"), "text")
    ) == list(range(0, 41, 2))
    assert sorted(
        collect_by_id(spark.read.parquet(f"{tmp_path}/clean"), "text")
    ) == list(range(0, 40, 2))


def test_predicts_language_of_unlabelled_documents(spark, tmp_path):
    syllables = {"en": "the wh ing sh ough ly", "de": "sch ei ung ich ber keit"}
    languages = ["en", "de"] * 15
    rows = [
        (i, generate_prose(i, 80, syllables[lang]), lang if i < 24 else None)
        for i, lang in enumerate(languages)
    ]
    write_rows(tmp_path / "in", f"{DOCUMENTS_SCHEMA}, lang string", rows)
    main(["label-languages", f"{tmp_path}/in", f"{tmp_path}/out"])
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/out"), "lang_pred") == dict(
        enumerate(languages)
    )


def test_reports_secret_offsets_without_exposing_values(spark, tmp_path):
    write_rows(
        tmp_path / "in",
        DOCUMENTS_SCHEMA,
        [(1, "use password=hunter22 here"), (2, generate_prose(0, 200)), (3, None)],
    )
    samples = table(
        spark, "token string, is_random boolean", [("name", False), ("x9Qz", True)]
    )
    samples.write.parquet(f"{tmp_path}/samples")
    for output, options in (
        ("own", []),
        ("given", ["--samples", f"{tmp_path}/samples"]),
    ):
        main(["scan-secrets", f"{tmp_path}/in", f"{tmp_path}/{output}", *options])
        assert spark.read.parquet(f"{tmp_path}/{output}").collect() == [
            (1, "assign", 4, 21)
        ]


def test_finds_nearest_neighbours_for_query_table(spark, tmp_path):
    vector_schema = "vec_id bigint, embedding array<double>"
    table(spark, vector_schema, [(1, [1.0, 0.0]), (2, [3.0, 1.0])]).write.parquet(
        f"{tmp_path}/in"
    )
    table(spark, vector_schema, [(9, [2.0, 1.0])]).write.parquet(f"{tmp_path}/queries")
    main(
        [
            "search-neighbours",
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            "--queries",
            f"{tmp_path}/queries",
            "-k",
            "2",
        ]
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/out").collect()) == [
        (9, 1, 2, 7.0),
        (9, 2, 1, 2.0),
    ]


def test_removes_duplicate_spans_and_applies_fill_in_the_middle(spark, tmp_path):
    write_rows(tmp_path / "in", DOCUMENTS_SCHEMA, [(1, "a b c d"), (2, "x a b c y")])
    main(["cut-repeats", f"{tmp_path}/in", f"{tmp_path}/cut", "--words", "3"])
    main(["infill", f"{tmp_path}/cut", f"{tmp_path}/out", "--unit", "word"])
    result = spark.read.parquet(f"{tmp_path}/out")
    assert collect_by_id(result, "text") == {1: "a b c d", 2: "x y"} and collect_by_id(
        result, "n"
    ) == {1: 4, 2: 2}


def test_whitens_embeddings(spark, tmp_path):
    table(
        spark, "embedding array<double>", [([1.0, 5.0],), ([7.0, 5.0],)]
    ).write.parquet(f"{tmp_path}/in")
    main(
        ["whiten-embeddings", f"{tmp_path}/in", f"{tmp_path}/out", "--components", "2"]
    )
    assert sorted(
        row.whitened for row in spark.read.parquet(f"{tmp_path}/out").collect()
    ) == [[-1.0], [1.0]]
    table(spark, "embedding array<double>", [([10.0, 0.0],)]).write.parquet(
        f"{tmp_path}/later"
    )
    main(
        [
            "whiten-more",
            f"{tmp_path}/later",
            f"{tmp_path}/more",
            "--like",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/more").first().whitened == [2.0]
