"""Pipeline settings, resolved while a plan is built."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Policy:
    """What a project switches on, and the limits its records obey.

    The defaults are those of a freshly configured app: telemetry from the
    ``production`` and ``staging`` environments is kept, personal data is
    scrubbed, SQL object names are kept but statements are not, and strict
    privacy is off.
    """

    enabled_environments: tuple[str, ...] = ("production", "staging")
    default_environment: str = "production"
    scrub_pii: bool = True
    capture_sql_objects: bool = True
    capture_sql_statement: bool = False
    breadcrumbs: bool = True
    max_breadcrumbs: int = 30
    performance: bool = True
    performance_period_s: int = 60
    tracing: bool = True
    slow_trace_threshold_ms: float = 1000.0
    max_spans_per_trace: int = 500
    metrics: bool = True
    changes: bool = True
    strict_privacy: bool = False
    allowed_fields: tuple[str, ...] = ()
    user_key: str | None = None
    app_image: str = "LumenCart"
    sdk_name: str = "swift"
    kinds_on: dict = field(default_factory=dict)

    def kind_enabled(self, kind: str) -> bool:
        """Whether records of ``kind`` are switched on; strict privacy turns breadcrumbs off."""
        if kind == "breadcrumb" and (self.strict_privacy or not self.breadcrumbs):
            return False
        switches = {
            "performance": self.performance,
            "timing": self.performance,
            "span": self.tracing,
            "metric": self.metrics,
            "change": self.changes,
        }
        return bool(self.kinds_on.get(kind, switches.get(kind, True)))

    def strict(self, allowed_fields=("screen", "attempt"), user_key: str | None = None) -> "Policy":
        """The same policy with strict privacy switched on."""
        from dataclasses import replace

        return replace(
            self, strict_privacy=True, allowed_fields=tuple(allowed_fields), user_key=user_key
        )


DEFAULT = Policy()
