"""Load staged files into typed raw tables, with rejected-record handling and a load ledger."""
