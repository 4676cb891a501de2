"""lcdesk: letter-of-credit document reconciliation on Apache Spark.

Turns EDI messages and ERP exports into typed tables of L/C advices, goods
receipts, tax invoices, registered L/Cs, negotiations and counterparties;
keeps them current with keyed upserts and deletions; and reconciles every
invoice against its receipt, L/C and negotiation.
"""

from lcdesk.session import build_session

__all__ = ["build_session"]
