"""Chat models behind HTTP: one request per prompt, and what each kind of reply means.

A reply counts as an answer only when it carries text.  Everything else becomes a
``ProviderError`` that keeps the server's own words, because these tell whether a quota
is used up.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Protocol

from tidewire.operators.failover import Provider, ProviderError
from tidewire.sources.http import UrllibTransport

TIMEOUT_S = 60.0
TEMPERATURE = 0.2


class ChatTransport(Protocol):
    def exchange(self, url: str, headers: dict, body: bytes, timeout: float, context: dict) -> tuple[int | None, str | None]:
        """Status and text of the reply to a POST, also for statuses that report an error."""


def _json_object(text: str | None) -> dict:
    try:
        parsed = json.loads(text or "")
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


def answer_text(status: int | None, body: str | None) -> str:
    """The model's text in a chat reply, or a ``ProviderError`` that says what came instead."""
    if status is None:
        raise ProviderError("no reply")
    reply = _json_object(body)
    if status >= 400 or "error" in reply:
        error = reply.get("error")
        said = error.get("message") if isinstance(error, dict) else error
        raise ProviderError(f"HTTP {status}: {said or (body or '').strip()[:200] or 'no details'}")
    choices = reply.get("choices")
    if not isinstance(choices, list):
        raise ProviderError(f"HTTP {status}: not a chat reply")
    message = choices[0].get("message") if choices and isinstance(choices[0], dict) else None
    content = message.get("content") if isinstance(message, dict) else None
    if not isinstance(content, str):
        raise ProviderError(f"HTTP {status}: no answer in the reply")
    return content


class ChatClient:
    """Sends prompts to one model of a server that speaks the common chat-completions format."""

    def __init__(self, url: str, model: str, key: str, transport: ChatTransport):
        self.url, self.model, self.transport = url, model, transport
        self.headers = {"Content-Type": "application/json", "Authorization": f"Bearer {key}"}

    def __call__(self, prompt: str, context: dict) -> str:
        request = {"model": self.model, "temperature": TEMPERATURE, "messages": [{"role": "user", "content": prompt}]}
        return answer_text(*self.transport.exchange(self.url, self.headers, json.dumps(request).encode(), TIMEOUT_S, context))


def chat_provider(label: str, url: str, key: str, transport: Callable[[], ChatTransport] = UrllibTransport) -> Provider:
    """A provider named ``label``; the part after its first slash is the model asked for."""
    return Provider(label, lambda: ChatClient(url, label.split("/", 1)[-1], key, transport()))


class RecordedReplies:
    """A transport that answers from recorded replies (``attempt, status, body``) carried with the article."""

    def exchange(self, url: str, headers: dict, body: bytes, timeout: float, context: dict) -> tuple[int | None, str | None]:
        return context["replay"].get(context["attempt"], (None, None))
