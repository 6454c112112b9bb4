SELECT max(invoicedate) AS as_of FROM ${sales}
