"""Brute-force reference for conversation repair: enumerate edit scripts and validate by regex."""

import hashlib
import re
from itertools import pairwise

WELL_FORMED = re.compile(r"(s?(ua)+)?")
WELL_FORMED_PREFIX = re.compile(r"s?(ua)*u?")


def find_violations(messages):
    """Yield the first violation, or None, for each (role, text) pair in `messages`."""
    for index, (role, text) in enumerate(messages):
        if not re.search(r"[^ \t-\r]", text):
            yield "blank"
        elif (role, text) in messages[:index]:
            yield "duplicate"
        else:
            yield None if re.search(r"[.!?][ \t-\r]*\Z", text) else "truncated"


def expand_with_insertions(scripts):
    """Extend (cost, audit, messages) scripts by up to two insertions, keeping valid prefixes."""
    for _ in range(2):
        scripts = scripts | {
            (cost + 2, audit + "I", (*repaired, (role, "")))
            for cost, audit, repaired in scripts
            for role in ("user", "assistant")
        }
    return {
        script
        for script in scripts
        if WELL_FORMED_PREFIX.fullmatch(role_initials(script[2]))
    }


def role_initials(messages):
    """Concatenate the first letter of each message's role."""
    return "".join(role[:1] or "?" for role, _ in messages)


def find_best_edit_script(messages):
    """Return the lowest-cost (cost, audit, repaired messages). Exhaustive up to three messages."""
    scripts = {(0, "", ())}
    for (role, text), violation in zip(
        messages, find_violations(messages), strict=True
    ):
        edits = [(3, "D", ())]
        if violation not in ("blank", "duplicate"):
            edits.append((bool(violation), "K", ((role, text),)))
            edits += [
                (2 + bool(violation), "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        scripts = expand_with_insertions(scripts)
        if len(messages) > 3:
            # Scripts ending in the same role have the same continuations, so keep only the best.
            scripts = {
                role_initials(script[2][-1:]): script
                for script in sorted(scripts)[::-1]
            }.values()
        scripts = {
            (cost + edit_cost, audit + edit_code, repaired + appended)
            for cost, audit, repaired in scripts
            for edit_cost, edit_code, appended in edits
        }
    return min(
        script
        for script in expand_with_insertions(scripts)
        if WELL_FORMED.fullmatch(role_initials(script[2]))
    )


def reference_report(turns, conv_ids=()):
    """Yield expected report rows for (conv_id, turn, role, text) turns and turnless `conv_ids`."""
    conversations = {conv_id: [] for conv_id in conv_ids}
    for conv_id, turn, *message in turns:
        message = tuple(" " if value is None else value for value in message)
        conversations.setdefault(conv_id, []).append(
            (turn is not None, turn or 0, message)
        )
    for conv_id, conv_turns in conversations.items():
        turn_numbers = {
            turn for has_turn_number, turn, _ in conv_turns if has_turn_number
        }
        messages = [message for _, _, message in sorted(conv_turns)]
        violations, (cost, audit, repaired) = list(
            find_violations(messages)
        ), find_best_edit_script(messages)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(violations.count, ("blank", "duplicate", "truncated")),
            sum(
                a + b not in ("su", "ua", "au")
                for a, b in pairwise(role_initials(messages))
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
