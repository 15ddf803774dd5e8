"""Models and endpoints that are made up for the tests. They log their calls to files, since they run in tasks."""

import io
import json
import time
import urllib.error
import uuid
from dataclasses import dataclass
from pathlib import Path

from quire.models.base import (
    ModelLimits,
    ModelError,
    ModelRefusalError,
    ModelUnavailableError,
)
from quire.models.hosted import HOSTED_LIMITS
from quire.models.offline import HashingEmbedder


@dataclass(frozen=True)
class CallLog:
    folder: Path

    def add(self, entry):
        self.folder.mkdir(exist_ok=True)
        draft = self.folder / uuid.uuid4().hex
        draft.write_text(json.dumps(entry))
        draft.rename(draft.with_suffix(".json"))

    def entries(self):
        return [json.loads(path.read_text()) for path in self.folder.glob("*.json")]

    def texts(self):
        return sorted(text for batch in self.entries() for text in batch)


@dataclass(frozen=True)
class LoggingEmbedder:
    """The offline model, except that it fails on any text that contains ``fails_on``."""

    calls: CallLog
    fails_on: str | None = None
    limits: ModelLimits = ModelLimits()
    model_id: str = "logging"
    dim: int = 256

    def load(self):
        def embed(texts):
            if self.fails_on and any(self.fails_on in text for text in texts):
                raise ModelError("outage")
            self.calls.add(texts)
            return HashingEmbedder().load()(texts)

        return embed


@dataclass(frozen=True)
class EchoChat:
    """Replies with its prompt. It refuses prompts that say ``refuse``, and fails on those with ``fails_on``."""

    calls: CallLog
    fails_on: str | None = None
    model_id: str = "echo"

    def load(self):
        def reply(prompt):
            self.calls.add([prompt.text])
            if "refuse" in prompt.text:
                raise ModelRefusalError("refused")
            if self.fails_on and self.fails_on in prompt.text:
                raise TimeoutError
            return prompt.text

        return reply


@dataclass(frozen=True)
class SlowChat:
    """Logs when each call starts, and echoes it a while later. It is down once ``down_after`` calls were made."""

    calls: CallLog
    down_after: int = 10**9
    seconds: float = 1.0
    limits: ModelLimits = HOSTED_LIMITS
    model_id: str = "slow"

    def load(self):
        def reply(prompt):
            if len(list(self.calls.folder.glob("*.json"))) >= self.down_after:
                raise ModelUnavailableError("outage")
            self.calls.add(time.time())
            time.sleep(self.seconds)
            return prompt.text

        return reply


@dataclass(frozen=True)
class FakeService:
    """Stands in for ``urlopen``: embeds a text as its length and 1, and answers chat with ``chat_reply``."""

    calls: CallLog
    status: int = 200
    chat_reply: str = "made-up reply"

    def __call__(self, request, timeout):
        body = json.loads(request.data)
        self.calls.add(
            {"at": time.time(), "token": request.get_header("Authorization"), **body}
        )
        status = 400 if "rejected" in body.get("input", []) else self.status
        if status != 200:
            raise urllib.error.HTTPError(
                request.full_url, status, "failed", {"Retry-After": "7"}, None
            )
        data = [
            {"index": n, "embedding": [len(text), 1]}
            for n, text in enumerate(body.get("input", []))
        ]
        answer = {
            "data": data[::-1],
            "choices": [{"message": {"content": self.chat_reply}}],
        }
        return io.BytesIO(json.dumps(answer).encode())


class FakeClock:
    def __init__(self):
        self.now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


@dataclass(frozen=True)
class OverlapGrader:
    """Grades 5 where the reply holds the expected phrase, or the sources hold the reply, and else 1."""

    model_id: str = "overlap-grader"

    def load(self):
        def grade(prompt):
            case = json.loads(prompt.text.rpartition("\n")[2])
            reply = case["reply"]
            expected = case.get("expected", "")
            holds = {
                "correctness": expected in reply,
                "faithfulness": reply in prompt.context,
            }
            return json.dumps({name: 5 if held else 1 for name, held in holds.items()})

        return grade
