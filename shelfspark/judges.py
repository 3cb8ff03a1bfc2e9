"""Judges for the precision audit. Any function matching the ``Judge`` signature can also be used.

Each is returned as a self-contained closure, so executors do not need this library installed.
"""

import json
import os
import re
import urllib.request
from collections.abc import Callable
from typing import Any

from shelfspark.operators.judging import Judge

INSTRUCTIONS = """\
You check a shop's search results. You are given a search term and numbered products.
Label a product PASS if a shopper who searched for the term would accept it as that very thing; \
brand, pack size and any flavour that the term does not name make no difference. Label it FAIL if \
it is something else, such as an accessory or a dish that merely contains the thing. Label it \
UNCLEAR if its text does not tell.
Answer with one JSON object and nothing else, with one result per product:
{"results": [{"idx": 0, "label": "PASS", "reason": "one short sentence"}]}"""


def phrase_judge(max_length: int = 60) -> Judge:
    """Create a no-cost judge for trial runs that passes descriptions containing the term.

    It also simulates a hosted model's failure modes, to show how the report handles them: it raises
    on terms with no letters, skips descriptions longer than ``max_length`` and returns labels with
    nonstandard case and whitespace.
    """

    def judge(term: str, items: list[dict[str, Any]]) -> str:
        if not re.search("[a-z]", term):
            raise ValueError(f"the term {term!r} has no letter")
        passed = {"label": " pass ", "reason": "phrase found"}
        failed = {"label": "fail", "reason": "phrase absent"}
        results = [
            {
                "idx": item["idx"],
                **(passed if term in item["description"].lower() else failed),
            }
            for item in items
            if len(item["description"]) <= max_length
        ]
        return json.dumps({"results": results})

    return judge


def chat_judge(
    url: str,
    model: str,
    api_key_env: str | None = None,
    *,
    timeout: float = 60,
    send: Callable[..., Any] = urllib.request.urlopen,
) -> Judge:
    """Create a judge that calls a hosted LLM through a chat completions endpoint.

    Args:
        api_key_env: the environment variable that holds the API key. The key is read on the
            executors, so it never appears in query plans, logs or serialized tasks.
        send: the callable that sends the HTTP request, for example an opener with a proxy.
    """

    def judge(term: str, items: list[dict[str, Any]]) -> str:
        user_prompt = json.dumps(
            {"search_term": term, "products": items}, ensure_ascii=False
        )
        messages = [
            {"role": "system", "content": INSTRUCTIONS},
            {"role": "user", "content": user_prompt},
        ]
        body = json.dumps({"model": model, "messages": messages}).encode()
        request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        if api_key_env:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[api_key_env]}"
            )
        with send(request, timeout=timeout) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    return judge
