SELECT invoice, stockcode, invoicedate, ${latest_sale} AS as_of FROM ${purchases}
