"""The JSON grammar (RFC 8259) as a transition table, for input too large for Spark's parser.

The table drives a pushdown automaton. Each token replaces the state on top of the stack, and a
token with no matching transition makes the input invalid. The input is a valid object if the stack
starts as `EXPECT_OBJECT` and ends empty.
"""

STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NON_STRING_SCALAR = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false|null"
)
WHITESPACE = r"[ \t\r\n]*+"

# Group 1 captures the token. An unexpected character matches outside it and has no transition.
TOKEN = rf"({STRING}|{NON_STRING_SCALAR}|[\[\]{{}}:,])|[^ \t\r\n]"

# Token types are 's' for a string, 'n' for any other scalar, and the literal punctuation character.
_VALUE_START_STATES = {"s": "", "n": "", "{": "O", "[": "L"}

# Maps (state, token type) to the replacement states, top of the stack first. Each state expects:
# T a whole document, V a value, O the first key or object end, K a key, M more members or object
# end, L the first element or array end, and E more elements or array end.
TRANSITIONS = {
    "T{": "O",
    **{f"V{token}": state for token, state in _VALUE_START_STATES.items()},
    **{"O}": "", "Os": ":VM", "Ks": ":VM", "::": "", "M,": "K", "M}": ""},
    **{f"L{token}": f"{state}E" for token, state in _VALUE_START_STATES.items()},
    **{"L]": "", "E,": "VE", "E]": ""},
}

EXPECT_OBJECT = "T"
EXPECT_VALUE = "V"

# Full stack contents when the next token is a key, or starts a value, in the top-level object.
EXPECT_TOP_LEVEL_KEY = ("O", "K")
EXPECT_TOP_LEVEL_VALUE = "VM"
