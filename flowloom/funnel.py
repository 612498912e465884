"""Funnel definition: steps, goods categories, targets and time zone."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from flowloom.days import DEFAULT_ZONE

# An action's matched steps are encoded as a bitmask in a signed 64-bit integer.
MAX_STEPS = 63

# Defaults for the completion step, the target steps (save, print and sign) and the fallback goods category.
COMPLETION_STEP = 6
TARGET_STEPS = {"salva": 6, "stampa": 7, "firma": 8}
DEFAULT_CATEGORY = "Altro"


@dataclass(frozen=True)
class Variant:
    """A matching rule for a step. The patterns and URL fragment are lowercase literal strings."""

    patterns: tuple[str, ...]
    match_exact: bool = True
    url_fragment: str = ""
    entry_no: int = 0


@dataclass(frozen=True)
class Step:
    """A funnel step. Steps with the same ``pagina`` belong to the same page."""

    index: int
    pagina: str
    label: str
    variants: tuple[Variant, ...]
    can_repeat: bool = True


@dataclass(frozen=True)
class Funnel:
    """Configuration for building flows from actions. Steps are sorted by index; the first is the entry step."""

    steps: tuple[Step, ...]
    categories: Mapping[str, tuple[str, ...]] = field(default_factory=dict, hash=False)
    completion_step: int = COMPLETION_STEP
    targets: Mapping[str, int] = field(default_factory=TARGET_STEPS.copy, hash=False)
    default_category: str = DEFAULT_CATEGORY
    zone: str = DEFAULT_ZONE

    def __post_init__(self) -> None:
        indexes = [step.index for step in self.steps]
        if indexes != sorted(set(indexes)):
            raise ValueError(
                f"steps must have distinct, ascending indexes, got {indexes}"
            )
        if len(indexes) > MAX_STEPS:
            raise ValueError(
                f"a funnel has at most {MAX_STEPS} steps, got {len(indexes)}"
            )

    @property
    def entry_can_repeat(self) -> bool:
        """Whether a second consecutive entry action counts as a reload rather than a new attempt."""
        return bool(self.steps) and self.steps[0].can_repeat

    def bit(self, step: Step) -> int:
        """Return the bit flag for ``step`` in a step bitmask."""
        return 1 << self.steps.index(step)

    def bits(self, steps: Iterable[Step]) -> int:
        """Return the combined bitmask for ``steps``."""
        return sum(self.bit(step) for step in steps)

    def page_of(self, step_index: int) -> str | None:
        """Return the page of a step, or ``None`` if the funnel has no such step."""
        return next(
            (step.pagina for step in self.steps if step.index == step_index), None
        )

    def with_first_variants(self) -> Funnel:
        """Return a copy of the funnel that keeps only the first variant of each step."""
        return replace(
            self,
            steps=tuple(
                replace(step, variants=step.variants[:1]) for step in self.steps
            ),
        )
