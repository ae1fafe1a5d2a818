"""Jobs that build the ledger, its intermediate results, and variants under other assumptions."""
