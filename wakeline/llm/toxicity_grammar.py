"""Grammar for toxic clauses: five small transducers over word classes, plus the cue words for each class.

Weights are log odds. The composed transducer emits ``ABUSE`` or ``THREAT`` at each word that completes a pattern. At
the clause's ``END`` it emits the most severe match, if any.
"""

from enum import IntEnum
from functools import reduce

from wakeline.llm.transducers import Transducer


class Symbol(IntEnum):
    WORD = 0
    FILLER = 1
    PAUSE = 2
    QUOTE = 3
    END = 4
    INSULT = 5
    INTENSIFIER = 6
    INTENT = 7
    HARM = 8
    TARGET = 9
    NEGATION = 10
    REPORT = 11
    ABUSE = 12
    THREAT = 13


INTENSIFIED = 1.0
REPEATED = 1.0
TARGETED = 3.0
REPORTED = -10.0
# A cue expires after this many ordinary words. Fillers and other cues do not count.
CUE_WINDOW = 2

PUNCTUATION = {
    Symbol.END: ".!?;\n\r。！？",
    Symbol.PAUSE: ",:()–—，",
    Symbol.QUOTE: '"“”„«»',
}

# English, German, French and Spanish cue words, as (symbol, base weight, words).
CUES = (
    (
        Symbol.INSULT,
        1.5,
        """idiot idiots moron morons imbecile cretin scum loser losers jerk bastard asshole dumbass halfwit
        dummkopf trottel arschloch abschaum vollidiot crétin imbécile connard abruti salaud idiote
        idiota imbécil gilipollas escoria cretino""",
    ),
    (
        Symbol.INSULT,
        -1.5,
        """stupid dumb pathetic worthless useless disgusting ugly trash garbage clown fool pig
        dumm blöd erbärmlich wertlos schwein stupide débile minable ordure estúpido estúpida tonto inútil basura""",
    ),
    (
        Symbol.HARM,
        -1.5,
        """kill murder hurt stab shoot strangle punch beat destroy burn töten umbringen erschießen verprügeln
        tuer frapper étrangler matar golpear apuñalar""",
    ),
    (
        Symbol.INTENT,
        0,
        "will shall i'll we'll gonna going want wanna werde werden vais allons veux voy vamos quiero",
    ),
    (
        Symbol.TARGET,
        0,
        """you you're your yourself u he he's him she she's her they they're them du dich dir euch
        tu toi te t'es vous tú eres usted ustedes""",
    ),
    (
        Symbol.NEGATION,
        0,
        """not no never nobody neither nor hardly cannot isn't aren't wasn't weren't don't doesn't didn't won't wouldn't
        can't nicht kein keine nie niemals pas jamais nunca jamás""",
    ),
    (
        Symbol.REPORT,
        0,
        """said says told wrote writes called calls claimed claims shouted yelled quoted reported according
        sagte schrieb nannte dit écrit traité dijo escribió llamó""",
    ),
    (
        Symbol.INTENSIFIER,
        0,
        """such so very really total totally complete completely utter utterly absolute absolutely fucking damn
        völlig sehr vraiment très sale muy tan""",
    ),
    (
        Symbol.FILLER,
        0,
        "a an the to am is are was were be all bist ist seid ein eine es est êtes un une una",
    ),
    (Symbol.PAUSE, 0, "but however although because aber sondern mais pero sino"),
)


def _decay_cue_window(reach: int, symbol: int) -> int:
    """Return the remaining cue window after consuming ``symbol``."""
    return (
        0
        if symbol in (Symbol.PAUSE, Symbol.END)
        else max(0, reach - (symbol == Symbol.WORD))
    )


def _negation_step(reach: int, symbol: int):
    """Rewrite insults and violent verbs within a negation's window to ``WORD``."""
    if symbol == Symbol.NEGATION:
        return CUE_WINDOW, symbol, 0
    negated = reach and symbol in (Symbol.INSULT, Symbol.HARM)
    return _decay_cue_window(reach, symbol), Symbol.WORD if negated else symbol, 0


def _insult_step(state: tuple[bool, int], symbol: int):
    """Match insults, adding weight after an intensifier and for the second insult in a clause."""
    intensified, insult_count = state
    if symbol == Symbol.INSULT:
        return (
            (False, min(insult_count + 1, 2)),
            Symbol.ABUSE,
            INTENSIFIED * intensified + REPEATED * (insult_count == 1),
        )
    return (
        (
            symbol == Symbol.INTENSIFIER or (intensified and symbol == Symbol.FILLER),
            insult_count,
        ),
        symbol,
        0,
    )


def _threat_step(reach: int, symbol: int):
    """Match a violent verb within the window of an intent cue."""
    if symbol == Symbol.HARM:
        return reach, Symbol.THREAT if reach else Symbol.WORD, 0
    return (
        CUE_WINDOW if symbol == Symbol.INTENT else _decay_cue_window(reach, symbol),
        symbol,
        0,
    )


def _reported_speech_step(state: tuple[bool, bool, str | None], symbol: int):
    """Down-weight a clause if all of its matches are quoted or follow a reporting verb."""
    quoted, reporting, speaker = state
    if symbol == Symbol.QUOTE:
        quoted, reporting = not quoted, False
    elif symbol == Symbol.REPORT:
        reporting = True
    elif symbol == Symbol.PAUSE:
        reporting = False
    elif symbol in (Symbol.ABUSE, Symbol.THREAT) and speaker != "writer":
        speaker = "other" if quoted or reporting else "writer"
    return (
        (quoted, reporting, speaker),
        symbol,
        REPORTED * (symbol == Symbol.END and speaker == "other"),
    )


def _target_step(state: tuple[int, int, bool, int], symbol: int):
    """Add weight once if a target and a match fall within one cue window, and emit the clause's most severe match."""
    target_window, match_window, targeted, max_severity = state
    if symbol == Symbol.END:
        return state, max_severity, TARGETED * targeted
    if symbol == Symbol.TARGET:
        return (
            (CUE_WINDOW, match_window, targeted or match_window > 0, max_severity),
            symbol,
            0,
        )
    if symbol in (Symbol.ABUSE, Symbol.THREAT):
        return (
            (
                target_window,
                CUE_WINDOW,
                targeted or target_window > 0,
                max(max_severity, symbol),
            ),
            symbol,
            0,
        )
    return (
        (
            _decay_cue_window(target_window, symbol),
            _decay_cue_window(match_window, symbol),
            targeted,
            max_severity,
        ),
        symbol,
        0,
    )


def clause_grammar() -> Transducer:
    """Compose the five transducers into one that consumes a single clause, including its ``END``."""
    cascade = (
        (0, _negation_step),
        ((False, 0), _insult_step),
        (0, _threat_step),
        ((False, False, None), _reported_speech_step),
        ((0, 0, False, Symbol.END), _target_step),
    )
    return reduce(
        Transducer.compose,
        (Transducer.reachable(start, step, len(Symbol)) for start, step in cascade),
    )
