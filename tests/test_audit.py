"""Tests for the precision audit. All judge replies and access keys are fake."""

import collections
import csv
import io
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from shelfspark.errors import SettingError
from shelfspark.jobs import quality
from shelfspark.judges import chat_judge, phrase_judge
from shelfspark.operators.sampling import (
    audit_sample,
    random_audit_sample,
    select_audit_terms,
)
from shelfspark.operators.verdicts import (
    judge_batch_outcomes,
    judge_consistency,
    reconcile_verdicts,
)
from shelfspark.sources.files import read_input, read_report, write_report
from tests.builders import at, catalog, make_df, hit, hits, values


def call(call_id, reply, **overrides):
    items = [
        {"idx": idx, "description": f"item {idx}", "categories": ""} for idx in (0, 1)
    ]
    return {
        "call_id": call_id,
        "audit_id": 1,
        "search_term": "milk",
        "batch_no": 0,
        "attempt": 1,
        "called_at": at(1),
        "batch_items": items,
        "reply": json.dumps({"results": reply}) if isinstance(reply, list) else reply,
        **overrides,
    }


def test_term_precedence_is_catalog_then_list_then_defaults(spark):
    buckets = catalog(spark, {"Tea": {}}).buckets
    assert values(select_audit_terms(spark, buckets, "milk"), "search_term") == ["tea"]
    assert values(
        select_audit_terms(spark, terms=" Oat  Milk,,oat milk"), "search_term"
    ) == ["oat milk"]
    assert values(
        select_audit_terms(spark, terms=" ,", default_terms="jam"), "search_term"
    ) == ["jam"]
    with pytest.raises(SettingError):
        select_audit_terms(spark, default_terms="")


def test_sample_is_sorted_by_code_point_with_nulls_first(spark):
    names = ["apple", "Zest", "", None, "apple", "beyond the limit"]
    curated = hits(
        spark, hit(search_term="Milk"), *(hit(description=name) for name in names)
    )
    sample = audit_sample(
        curated, select_audit_terms(spark, terms="Milk"), limit=4, batch_size=3
    )
    assert values(sample, "idx", "batch_no", "description") == [
        (0, 0, ""),
        (1, 0, ""),
        (2, 0, "Zest"),
        (3, 1, "apple"),
    ]


def test_random_sample_is_uniform_and_deterministic_per_seed(spark):
    names = [None, "", "a", "b", "c", "d", *["popular"] * 20]
    curated = hits(
        spark,
        *(
            hit(search_term=f"term {n}", description=name)
            for n in range(600)
            for name in names
        ),
    )

    def draw_sample(df, seed):
        return values(
            random_audit_sample(df, 2, seed),
            "term",
            "description",
            "population",
            "weight",
        )

    sample = draw_sample(curated, 1)
    assert len(set(sample)) == 1200
    assert {row[2:] for row in sample} == {(6, 3.0)}
    sample_counts = collections.Counter(row[1] for row in sample)
    assert len(sample_counts) == 6
    assert all(160 < count < 240 for count in sample_counts.values())
    assert draw_sample(curated.repartition(5), 1) == sample != draw_sample(curated, 2)


def test_malformed_replies_are_classified_by_error_type(spark):
    failures = {
        ' {"results": []}\n': None,
        None: "JSONDecodeError",
        '```json\n{"results": []}\n```': "JSONDecodeError",
        '{"results": [{"idx": 0}]': "JSONDecodeError",
        '{"results": "none"}': "ValueError",
        "{}": "ValueError",
        "[]": "AttributeError",
        '{"results": [{"idx": 0}, "{}"]}': "AttributeError",
        '{"results": [null]}': "AttributeError",
    }
    calls = make_df(
        spark,
        "judge_calls",
        [call(n, reply, batch_no=n) for n, reply in enumerate(failures)],
    )
    assert values(judge_batch_outcomes(calls), "batch_no", "failure") == list(
        enumerate(failures.values())
    )


def test_every_item_gets_one_verdict_regardless_of_reply(spark):
    malformed_results = [
        {"idx": 0, "label": "FAIL"},
        {"idx": 0, "label": " pass "},
        {"idx": 9},
        {},
    ]
    rows = [
        call(1, None, error_type="Timeout"),
        call(2, malformed_results, attempt=2),
        call(3, [{"idx": 1, "label": "FAIL"}], attempt=2),
        call(
            4,
            [{"idx": 0, "label": "maybe"}, {"idx": 1, "reason": " odd\n"}],
            batch_no=1,
        ),
        call(5, "[]", batch_no=2, attempt=5),
        call(6, malformed_results, batch_no=2, attempt=5, error_type="Quota"),
    ]
    verdicts = values(
        reconcile_verdicts(make_df(spark, "judge_calls", rows)),
        "batch_no",
        "idx",
        "label",
        "reason",
    )
    assert [verdict[2:] for verdict in verdicts] == [
        ("PASS", ""),
        ("UNCLEAR", "Missing idx in model output"),
        ("UNCLEAR", "Invalid label returned"),
        ("UNCLEAR", "odd"),
        ("UNCLEAR", "LLM error: Quota"),
        ("UNCLEAR", "LLM error: Quota"),
    ]


def test_counts_label_flips_across_blocks_of_hot_product(spark, as_if_large):
    labels = ["PASS", "FAIL", "UNCLEAR", "FAIL", "PASS", "FAIL"] * 50
    rows = [
        call(n, [{"idx": 0, "label": label}], audit_id=n)
        for n, label in enumerate(labels)
    ]
    consistency_df = judge_consistency(
        reconcile_verdicts(make_df(spark, "judge_calls", rows))
    )
    assert values(consistency_df, "passed", "failed", "flips", "latest_label") == [
        (100, 150, 199, "FAIL")
    ]


def test_reports_round_trip_in_spark_and_plain_python(spark, tmp_path):
    texts = [
        "",
        " padded ",
        'a "b", c',
        '""',
        "one\ntwo",
        "one\r\ntwo\r",
        "back\\",
        '\\"',
        "#1 é 🍃",
    ]
    expected = list(enumerate(texts))
    write_report(make_df(spark, "idx int, text string", expected), f"{tmp_path}/report")
    for file_format in ("csv", "jsonl"):
        report_df = read_report(
            spark, f"{tmp_path}/report", "idx int, text string", file_format
        )
        assert values(report_df, "idx", "text") == expected
    parsed = []
    for part in tmp_path.glob("report/csv/*.csv"):
        with part.open(encoding="utf-8", newline="") as file:
            parsed += [(int(row["idx"]), row["text"]) for row in csv.DictReader(file)]
    assert sorted(parsed) == expected


def test_audit_retries_failures_and_never_resends_answered_batches(
    spark, tmp_path, monkeypatch
):
    def judge(term, items):
        call_log = tmp_path / f"{term}.calls"
        with call_log.open("a") as file:
            file.write("x")
        if term == "tea":
            raise TimeoutError
        if len(call_log.read_text()) < 3:
            return "Sorry, I cannot help."
        return json.dumps(
            {"results": [{"idx": item["idx"], "label": "PASS"} for item in items]}
        )

    def run_audit():
        curated = hits(spark, hit(), hit(search_term="tea"))
        terms = select_audit_terms(spark, terms="milk, tea, jam")
        return quality.audit(
            curated,
            terms,
            judge,
            str(tmp_path),
            retry_waits=[0] * 4,
            concurrency=2,
            run_time=at(3, 23, 4, 5),
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(quality, "write_report", None)
        run_audit()
    assert [(tmp_path / f"{term}.calls").read_text() for term in ("milk", "tea")] == [
        "xxx",
        "xxxxx",
    ]

    report = run_audit()
    assert (tmp_path / "milk.calls").read_text() == "xxx"
    assert values(report.verdicts, "label", "reason") == [
        ("PASS", ""),
        ("UNCLEAR", "LLM error: TimeoutError"),
    ]
    assert (report.rows, report.unanswered_rows, report.empty_terms) == (2, 1, 1)
    assert Path(report.folder) == tmp_path / "2025/Mar/03/20250303_230405"
    assert read_input(spark, "judge_calls", tmp_path / "judge_calls").count() == 13
    with pytest.raises(SettingError, match="already complete"):
        run_audit()


def test_phrase_judge_skips_long_items_and_rejects_terms_without_tokens():
    items = [
        {"idx": 0, "description": "Oat MILK"},
        {"idx": 1, "description": "milk" * 16},
    ]
    assert [
        result["idx"] for result in json.loads(phrase_judge()("milk", items))["results"]
    ] == [0]
    with pytest.raises(ValueError):
        phrase_judge()("½ & ½", items)


def test_chat_judge_sends_term_and_items_and_returns_reply(monkeypatch):
    sent_requests = []

    def send(request, timeout):
        sent_requests.append(request)
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": '{"results": []}'}}]})
        )

    monkeypatch.setenv("JUDGE_KEY", "made-up-key")
    judge = chat_judge("https://judge.example/chat", "small", "JUDGE_KEY", send=send)
    items = [{"idx": 0, "description": "Crème", "categories": ""}]
    assert judge("milk", items) == '{"results": []}'
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"
    prompt = json.loads(sent_requests[0].data)["messages"][-1]["content"]
    assert json.loads(prompt) == {"search_term": "milk", "products": items}


def test_interrupted_audit_repeats_at_most_one_wave_on_resume(spark, tmp_path):
    def judge(term, items):
        with (tmp_path / "calls").open("a") as file:
            file.write("x")
            if file.tell() == 6:
                raise KeyboardInterrupt
        return json.dumps({"results": []})

    def run_audit():
        curated = hits(spark, *(hit(description=f"Milk {n}") for n in range(6)))
        terms = select_audit_terms(spark, terms="milk")
        settings = {
            "batch_size": 1,
            "wave_size": 2,
            "concurrency": 1,
            "run_time": at(3),
        }
        return quality.audit(
            curated, terms, judge, str(tmp_path / "audits"), **settings
        )

    with pytest.raises(PySparkException):
        run_audit()
    assert run_audit().rows == 6
    assert len((tmp_path / "calls").read_text()) == 6 + 2
