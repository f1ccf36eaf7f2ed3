"""Incremental UTF-8 decoding for streams in which a token may end in the middle of a character."""

(
    _COMPLETE,
    _NEEDS_ONE,
    _NEEDS_TWO,
    _NEEDS_THREE,
    _AFTER_E0,
    _AFTER_ED,
    _AFTER_F0,
    _AFTER_F4,
) = range(8)

# Well-formed byte sequences from table 3-7 of the Unicode standard, as (lowest byte, highest byte, next state).
_LEAD_BYTE_RANGES = (
    (0xC2, 0xDF, _NEEDS_ONE),
    (0xE0, 0xE0, _AFTER_E0),
    (0xE1, 0xEC, _NEEDS_TWO),
    (0xED, 0xED, _AFTER_ED),
    (0xEE, 0xEF, _NEEDS_TWO),
    (0xF0, 0xF0, _AFTER_F0),
    (0xF1, 0xF3, _NEEDS_THREE),
    (0xF4, 0xF4, _AFTER_F4),
)
_CONTINUATIONS = {
    _NEEDS_ONE: (0x80, 0xBF, _COMPLETE),
    _NEEDS_TWO: (0x80, 0xBF, _NEEDS_ONE),
    _NEEDS_THREE: (0x80, 0xBF, _NEEDS_TWO),
    _AFTER_E0: (0xA0, 0xBF, _NEEDS_ONE),
    _AFTER_ED: (0x80, 0x9F, _NEEDS_ONE),
    _AFTER_F0: (0x90, 0xBF, _NEEDS_TWO),
    _AFTER_F4: (0x80, 0x8F, _NEEDS_TWO),
}
_STATE_AFTER_LEAD = {
    byte: state
    for low, high, state in _LEAD_BYTE_RANGES
    for byte in range(low, high + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8Stream:
    """A streaming decoder whose concatenated output matches ``bytes.decode(errors="replace")`` for any chunking."""

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Decode a chunk, buffering any incomplete trailing character."""
        data = self._unfinished + data
        state, num_pending = _COMPLETE, 0
        # A lead byte always resets the state machine, so only the last few bytes determine its state.
        for byte in data[-_MAX_PENDING_BYTES:]:
            low, high, next_state = _CONTINUATIONS.get(state, (1, 0, _COMPLETE))
            if low <= byte <= high:
                state, num_pending = next_state, num_pending + 1
            else:
                state = _STATE_AFTER_LEAD.get(byte, _COMPLETE)
                num_pending = 1
        end = len(data) if state == _COMPLETE else len(data) - num_pending
        self._unfinished = data[end:]
        return data[:end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning a replacement character if the last character was truncated."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
