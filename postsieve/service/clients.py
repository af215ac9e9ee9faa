"""Suppression service clients. Executors create their own instances, so pass a class or a ``functools.partial``."""

from postsieve.service.calls import ServiceError
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)


class AwsClient:
    """Client for the Amazon SES account-level suppression list. Requires ``boto3`` on the executors."""

    def __init__(self, profile: str | None = None, region: str | None = None):
        try:
            import boto3
        except ImportError as exc:
            raise RuntimeError(
                "Install boto3 on the executors to submit addresses to AWS"
            ) from exc
        self._api = boto3.Session(profile_name=profile, region_name=region).client(
            "sesv2"
        )

    def suppress(self, address: str, reason: str) -> None:
        try:
            self._api.put_suppressed_destination(EmailAddress=address, Reason=reason)
        except self._api.exceptions.ClientError as exc:
            code = exc.response["Error"]["Code"]
            metadata = exc.response["ResponseMetadata"]
            raise ServiceError(code, metadata.get("HTTPStatusCode"), str(exc)) from exc
