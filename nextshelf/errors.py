"""Exceptions raised when a job aborts deliberately."""


class JobStopped(Exception):
    """Base class for deliberate job aborts. Previously stored or published data is left intact."""


class SourceSchemaError(JobStopped):
    """A source table is missing or does not match its declared schema."""


class FeedChangedError(JobStopped):
    """A feed no longer matches what an earlier run ingested, so continuing would lose or duplicate rows."""


class MissingTableError(JobStopped):
    """A required table has no completed write."""


class StaleStagingError(JobStopped):
    """Accounts have moved or been removed since the staging table was built."""


class RunIdConflictError(JobStopped):
    """The run id is already used by another run."""


class ChecksFailedError(JobStopped):
    """A result failed validation and cannot be published."""


class RunNotPublishedError(JobStopped):
    """The run that the views should point to was never published."""


class ViewsInUseError(JobStopped):
    """A trial run would replace views that point to a persisted run."""
