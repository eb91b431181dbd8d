"""Graph analyses of students and events."""

from quadrangle.plans.networks.audiences import audience_communities, audience_overlap
from quadrangle.plans.networks.contacts import attendance_contact_chains
from quadrangle.plans.networks.identities import attendee_identity_clusters

__all__ = [
    "attendance_contact_chains",
    "attendee_identity_clusters",
    "audience_communities",
    "audience_overlap",
]
